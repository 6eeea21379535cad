-- Score rows flattened to one row per behaviour and per maxSpeed entry.
WITH s AS (SELECT row_number() OVER () AS rid, * FROM safety_scores),
e AS (
  SELECT rid, bh.behaviorType AS evento, bh.count AS cnt, CAST(NULL AS BIGINT) AS dur
  FROM (SELECT rid, UNNEST(behaviors) AS bh FROM s)
  UNION ALL
  SELECT rid, 'maxSpeed', NULL, sp.durationMilliseconds
  FROM (SELECT rid, UNNEST(speeding) AS sp FROM s) WHERE sp.speedingType = 'maxSpeed'
)
SELECT s.tagId, s.startTime, s.tagScore, e.evento, CAST(e.cnt AS BIGINT) AS count,
       CASE WHEN e.dur >= 0 THEN ((e.dur + 1800) // 3600) / 1000.0
            ELSE -(((-e.dur) + 1800) // 3600) / 1000.0 END AS DurationHours,
       CASE WHEN s.driveTimeMilliseconds >= 0 THEN ((s.driveTimeMilliseconds + 1800) // 3600) / 1000.0
            ELSE -(((-s.driveTimeMilliseconds) + 1800) // 3600) / 1000.0 END AS DriveDistanceHours,
       s.driveDistanceMeters / 1000.0 AS DriveDistanceKilometers
FROM s LEFT JOIN e ON s.rid = e.rid
