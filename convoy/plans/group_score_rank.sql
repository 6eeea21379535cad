-- Groups ranked by weekly score, best first, ties sharing a rank.
WITH g AS (SELECT id AS parentTagId, name AS parentTagName FROM org_tags WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')),
w AS (
  SELECT g.parentTagId, g.parentTagName, s.startTime, AVG(DISTINCT s.tagScore) AS score,
         CAST(timezone('America/Mexico_City', strptime(s.startTime, '%Y-%m-%dT%H:%M:%S.%gZ')::TIMESTAMP AT TIME ZONE 'UTC') AS DATE) AS local_date
  FROM safety_scores s JOIN g ON s.tagId = g.parentTagId
  GROUP BY 1, 2, 3
)
SELECT startTime, parentTagId, parentTagName, score,
       CAST(rank() OVER (PARTITION BY startTime ORDER BY score DESC) AS INTEGER) AS rank
FROM w WHERE score IS NOT NULL
