-- Group weeks whose score departs more than three deviations from the previous eight weeks.
WITH g AS (SELECT id AS parentTagId, name AS parentTagName FROM org_tags WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')),
w AS (
  SELECT g.parentTagId, g.parentTagName, s.startTime, AVG(DISTINCT s.tagScore) AS score,
         CAST(timezone('America/Mexico_City', strptime(s.startTime, '%Y-%m-%dT%H:%M:%S.%gZ')::TIMESTAMP AT TIME ZONE 'UTC') AS DATE) AS local_date
  FROM safety_scores s JOIN g ON s.tagId = g.parentTagId
  GROUP BY 1, 2, 3
)
, h AS (
  SELECT w.parentTagId, w.startTime, w.score, COUNT(*) AS n, AVG(p.score) AS mean_prev,
         stddev_pop(p.score) AS std_prev
  FROM w JOIN w p ON p.parentTagId = w.parentTagId
   AND p.local_date BETWEEN w.local_date - 56 AND w.local_date - 7
  WHERE w.score IS NOT NULL AND p.score IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT parentTagId, startTime, score, mean_prev, std_prev, (score - mean_prev) / std_prev AS z
FROM h WHERE n >= 4 AND std_prev > 0 AND abs((score - mean_prev) / std_prev) > 3
