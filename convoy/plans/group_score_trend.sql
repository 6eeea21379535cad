-- Each group's weekly score next to the score seven local days earlier.
WITH g AS (SELECT id AS parentTagId, name AS parentTagName FROM org_tags WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')),
w AS (
  SELECT g.parentTagId, g.parentTagName, s.startTime, AVG(DISTINCT s.tagScore) AS score,
         CAST(timezone('America/Mexico_City', strptime(s.startTime, '%Y-%m-%dT%H:%M:%S.%gZ')::TIMESTAMP AT TIME ZONE 'UTC') AS DATE) AS local_date
  FROM safety_scores s JOIN g ON s.tagId = g.parentTagId
  GROUP BY 1, 2, 3
)
SELECT w.parentTagId, w.parentTagName, w.startTime, w.score, p.score AS prev_score, w.score - p.score AS change
FROM w LEFT JOIN w p ON p.parentTagId = w.parentTagId AND p.local_date = w.local_date - 7
