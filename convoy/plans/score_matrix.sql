-- One wide row per scored tag, period and measures, one summed column per event type.
WITH e AS (
  SELECT tagId, startTime, tagScore, driveTimeMilliseconds AS t, driveDistanceMeters AS m,
         bh.behaviorType AS evento, bh.count AS cnt
  FROM (SELECT *, UNNEST(behaviors) AS bh FROM safety_scores)
  UNION ALL
  SELECT tagId, startTime, tagScore, driveTimeMilliseconds, driveDistanceMeters, 'maxSpeed', NULL
  FROM (SELECT *, UNNEST(speeding) AS sp FROM safety_scores) WHERE sp.speedingType = 'maxSpeed'
), e2 AS (
  SELECT tagId, startTime, tagScore, evento, cnt,
         CASE WHEN t >= 0 THEN ((t + 1800) // 3600) / 1000.0 ELSE -(((-t) + 1800) // 3600) / 1000.0 END AS h,
         m / 1000.0 AS km
  FROM e WHERE evento IS NOT NULL
)
SELECT tagId AS parentTagId, startTime, tagScore AS parentTagScore, h AS DriveDistanceHours,
       km AS DriveDistanceKilometers,
       CAST(SUM(CASE WHEN evento = 'harshAcceleration' THEN COALESCE(cnt, 0) END) AS BIGINT) AS harshAcceleration,
       CAST(SUM(CASE WHEN evento = 'harshBraking' THEN COALESCE(cnt, 0) END) AS BIGINT) AS harshBraking,
       CAST(SUM(CASE WHEN evento = 'harshTurn' THEN COALESCE(cnt, 0) END) AS BIGINT) AS harshTurn,
       CAST(SUM(CASE WHEN evento = 'crash' THEN COALESCE(cnt, 0) END) AS BIGINT) AS crash,
       CAST(SUM(CASE WHEN evento = 'rollingStop' THEN COALESCE(cnt, 0) END) AS BIGINT) AS rollingStop,
       CAST(SUM(CASE WHEN evento = 'followingDistance' THEN COALESCE(cnt, 0) END) AS BIGINT) AS followingDistance,
       CAST(SUM(CASE WHEN evento = 'inattentiveDriving' THEN COALESCE(cnt, 0) END) AS BIGINT) AS inattentiveDriving,
       CAST(SUM(CASE WHEN evento = 'mobileUsage' THEN COALESCE(cnt, 0) END) AS BIGINT) AS mobileUsage,
       CAST(SUM(CASE WHEN evento = 'maxSpeed' THEN COALESCE(cnt, 0) END) AS BIGINT) AS maxSpeed
FROM e2 GROUP BY tagId, startTime, tagScore, h, km
