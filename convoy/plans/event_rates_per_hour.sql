-- Safety events per 100 driving hours per group, week and behaviour type.
WITH g AS (SELECT id FROM org_tags WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')),
d AS (SELECT DISTINCT * FROM safety_scores WHERE tagId IN (SELECT id FROM g)),
h AS (SELECT tagId, startTime, SUM(driveTimeMilliseconds) / 3600000.0 AS drive_hours FROM d GROUP BY 1, 2),
e AS (
  SELECT tagId, startTime, b.behaviorType AS behaviorType, CAST(SUM(COALESCE(b.count, 0)) AS BIGINT) AS events
  FROM (SELECT tagId, startTime, UNNEST(behaviors) AS b FROM d) WHERE b.behaviorType IS NOT NULL GROUP BY 1, 2, 3
)
SELECT e.tagId AS parentTagId, e.startTime, e.behaviorType, e.events, h.drive_hours,
       CASE WHEN h.drive_hours <> 0 THEN 100 * e.events / h.drive_hours END AS events_per_100h
FROM e JOIN h ON e.tagId = h.tagId AND e.startTime = h.startTime
