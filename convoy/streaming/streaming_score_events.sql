-- Typed behaviour events and maxSpeed entries of every score row.
SELECT tagId, startTime, b.behaviorType AS evento, CAST(b.count AS BIGINT) AS count
FROM (SELECT tagId, startTime, UNNEST(behaviors) AS b FROM safety_scores) WHERE b.behaviorType IS NOT NULL
UNION ALL
SELECT tagId, startTime, 'maxSpeed', CAST(NULL AS BIGINT)
FROM (SELECT tagId, startTime, UNNEST(speeding) AS sp FROM safety_scores) WHERE sp.speedingType = 'maxSpeed'
