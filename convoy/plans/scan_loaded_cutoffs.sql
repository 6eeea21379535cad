-- Rows and distinct groups per stored cutoff.
SELECT fecha_corte, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT parentTagId) AS BIGINT) AS groups
FROM report_history GROUP BY fecha_corte
