-- Weekly drive time and events rolled up each group's whole subtree.
WITH RECURSIVE g AS (SELECT id FROM org_tags WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')),
sub(gid, tagId) AS (
  SELECT id, id FROM g
  UNION
  SELECT sub.gid, t.id FROM sub JOIN org_tags t ON t.parentTagId = sub.tagId
),
d AS (SELECT DISTINCT * FROM safety_scores),
e AS (
  SELECT tagId, startTime, driveTimeMilliseconds,
         COALESCE(list_sum(list_transform(COALESCE(behaviors, []), lambda b: COALESCE(b.count, 0))), 0) AS events
  FROM d
)
SELECT sub.gid AS parentTagId, e.startTime, CAST(COUNT(DISTINCT e.tagId) AS BIGINT) AS tags_scored,
       SUM(e.driveTimeMilliseconds) / 3600000.0 AS drive_hours, CAST(SUM(e.events) AS BIGINT) AS events
FROM e JOIN sub ON sub.tagId = e.tagId
GROUP BY 1, 2
