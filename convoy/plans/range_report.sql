-- Group report for the explicit range 28 Nov 2022 to 4 Dec 2022 as one period.
WITH params AS (
  SELECT DATE '2022-11-28' AS d0, DATE '2022-12-04' AS d1
), week AS (
  SELECT d0, d1 FROM params
), b AS (
  SELECT make_timestamptz(year(d0), month(d0), day(d0), 0, 0, 0, 'America/Mexico_City') AS start_ts,
         make_timestamptz(year(d1), month(d1), day(d1), 23, 59, 59, 'America/Mexico_City') AS end_ts
  FROM week
), p AS (
  SELECT epoch_ms(start_ts) AS start_ms, epoch_ms(end_ts) AS end_ms,
         strftime(timezone('UTC', start_ts), '%Y-%m-%dT%H:%M:%S.000Z') AS start_iso,
         strftime(timezone('UTC', end_ts), '%Y-%m-%dT%H:%M:%S.000Z') AS end_iso,
         timezone('UTC', end_ts) - INTERVAL 6 HOUR AS fecha_corte
  FROM b
), groups AS (
  SELECT id AS parentTagId, name AS parentTagName FROM org_tags
  WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')
), s AS (
  SELECT tagId, tagScore, driveTimeMilliseconds AS t, driveDistanceMeters AS m, behaviors, speeding
  FROM safety_scores WHERE startTime = (SELECT start_iso FROM p) AND endTime = (SELECT end_iso FROM p)
), ev AS (
  SELECT tagId, tagScore, t, m, bh.behaviorType AS evento, bh.count AS cnt
  FROM (SELECT *, UNNEST(behaviors) AS bh FROM s)
  UNION ALL
  SELECT tagId, tagScore, t, m, 'maxSpeed', NULL
  FROM (SELECT *, UNNEST(speeding) AS sp FROM s) WHERE sp.speedingType = 'maxSpeed'
), ev2 AS (
  SELECT tagId, tagScore, evento, cnt,
         CASE WHEN t >= 0 THEN ((t + 1800) // 3600) / 1000.0 ELSE -(((-t) + 1800) // 3600) / 1000.0 END AS h,
         m / 1000.0 AS km
  FROM ev WHERE evento IS NOT NULL
), matrix AS (
  SELECT tagId AS parentTagId, tagScore AS parentTagScore, h AS DriveDistanceHours, km AS DriveDistanceKilometers,
    CAST(SUM(CASE WHEN evento = 'harshAcceleration' THEN COALESCE(cnt, 0) END) AS BIGINT) AS harshAcceleration,
    CAST(SUM(CASE WHEN evento = 'harshBraking' THEN COALESCE(cnt, 0) END) AS BIGINT) AS harshBraking,
    CAST(SUM(CASE WHEN evento = 'harshTurn' THEN COALESCE(cnt, 0) END) AS BIGINT) AS harshTurn,
    CAST(SUM(CASE WHEN evento = 'crash' THEN COALESCE(cnt, 0) END) AS BIGINT) AS crash,
    CAST(SUM(CASE WHEN evento = 'rollingStop' THEN COALESCE(cnt, 0) END) AS BIGINT) AS rollingStop,
    CAST(SUM(CASE WHEN evento = 'followingDistance' THEN COALESCE(cnt, 0) END) AS BIGINT) AS followingDistance,
    CAST(SUM(CASE WHEN evento = 'inattentiveDriving' THEN COALESCE(cnt, 0) END) AS BIGINT) AS inattentiveDriving,
    CAST(SUM(CASE WHEN evento = 'maxSpeed' THEN COALESCE(cnt, 0) END) AS BIGINT) AS maxSpeed
  FROM ev2 GROUP BY tagId, tagScore, h, km
), vdim AS (
  SELECT id AS vehicleId, tags[1].parentTagId AS parentTagId FROM fleet_vehicles
), attributed AS (
  SELECT v.vehicleId, COALESCE(g.parentTagName, 'Sin Parent Tag') AS parentTagName
  FROM vdim v LEFT JOIN (SELECT DISTINCT * FROM groups) g ON v.parentTagId = g.parentTagId
  WHERE COALESCE(g.parentTagName, 'Sin Parent Tag') IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')
), trips AS (
  SELECT vehicleId, driverId FROM vehicle_trips
  WHERE TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT)
        BETWEEN (SELECT start_ms FROM p) AND (SELECT end_ms FROM p)
), ratio AS (
  SELECT a.parentTagName,
         CAST(SUM(CASE WHEN t.driverId = '0' THEN 0 ELSE 1 END) AS BIGINT) AS viajesAsignados,
         CAST(COUNT(*) AS BIGINT) AS totalViajes
  FROM trips t JOIN attributed a ON t.vehicleId = a.vehicleId GROUP BY a.parentTagName
)
SELECT g.parentTagId, g.parentTagName, m.parentTagScore, m.DriveDistanceHours, m.DriveDistanceKilometers,
       m.harshAcceleration, m.harshBraking, m.harshTurn, m.crash, m.rollingStop, m.followingDistance,
       m.inattentiveDriving, m.maxSpeed, r.viajesAsignados, r.totalViajes,
       r.viajesAsignados / r.totalViajes AS proporcionAsignados,
       (SELECT fecha_corte FROM p) AS fecha_corte
FROM groups g
LEFT JOIN matrix m ON m.parentTagId = g.parentTagId
LEFT JOIN ratio r ON r.parentTagName = g.parentTagName
