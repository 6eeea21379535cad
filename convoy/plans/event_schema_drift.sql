-- Behaviour types with no report-table column of exactly that name.
WITH r AS (SELECT row_number() OVER () AS rid, startTime, behaviors FROM safety_scores),
t AS (SELECT DISTINCT rid, startTime, b.behaviorType AS behaviorType FROM (SELECT rid, startTime, UNNEST(behaviors) AS b FROM r)),
cols AS (SELECT column_name FROM (DESCRIBE report_history))
SELECT behaviorType, MIN(startTime) AS first_start, CAST(COUNT(*) AS BIGINT) AS score_rows
FROM t WHERE behaviorType IS NOT NULL AND behaviorType NOT IN (SELECT column_name FROM cols)
GROUP BY behaviorType
