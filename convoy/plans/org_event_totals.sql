-- Fleet-wide count of each behaviour type per requested week.
WITH e AS (SELECT startTime, tagId, UNNEST(behaviors) AS b FROM safety_scores)
SELECT startTime, b.behaviorType AS behaviorType, CAST(SUM(COALESCE(b.count, 0)) AS BIGINT) AS events,
       CAST(COUNT(DISTINCT tagId) AS BIGINT) AS tags
FROM e WHERE b.behaviorType IS NOT NULL GROUP BY 1, 2
