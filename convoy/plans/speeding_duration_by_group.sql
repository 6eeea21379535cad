-- Time in each speeding band per group and week.
WITH g AS (SELECT id FROM org_tags WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')),
e AS (SELECT tagId, startTime, UNNEST(speeding) AS sp FROM safety_scores WHERE tagId IN (SELECT id FROM g)),
a AS (
  SELECT tagId AS parentTagId, startTime, sp.speedingType AS speedingType, CAST(COUNT(*) AS BIGINT) AS entries,
         SUM(sp.durationMilliseconds) AS d
  FROM e WHERE sp.speedingType IS NOT NULL GROUP BY 1, 2, 3
)
SELECT parentTagId, startTime, speedingType, entries,
       CASE WHEN d >= 0 THEN ((d + 1800) // 3600) / 1000.0 ELSE -(((-d) + 1800) // 3600) / 1000.0 END AS DurationHours
FROM a
