-- Sundays stored under both the 22:59:59 and the 23:59:59 cutoff.
WITH h AS (
  SELECT CAST(fecha_corte AS DATE) AS local_sunday, strftime(fecha_corte, '%H:%M:%S') AS t
  FROM report_history WHERE strftime(fecha_corte, '%H:%M:%S') IN ('22:59:59', '23:59:59')
), g AS (
  SELECT local_sunday, CAST(SUM(CASE WHEN t = '22:59:59' THEN 1 ELSE 0 END) AS BIGINT) AS rows_2259,
         CAST(SUM(CASE WHEN t = '23:59:59' THEN 1 ELSE 0 END) AS BIGINT) AS rows_2359
  FROM h GROUP BY 1
)
SELECT * FROM g WHERE rows_2259 > 0 AND rows_2359 > 0
