-- Report rows of every valid run request, computed by brute force per run.
WITH r AS (
  SELECT *, CAST(timezone('America/Mexico_City', as_of) AS DATE) AS today,
         TRY_CAST(printf('%04d-%02d-%02d', ano_i, mes_i, dia_i) AS DATE) AS di,
         TRY_CAST(printf('%04d-%02d-%02d', ano_f, mes_f, dia_f) AS DATE) AS df
  FROM run_requests
), d AS (
  SELECT *, CAST(today - (isodow(today) - 1 + 7) * INTERVAL 1 DAY AS DATE) AS wk FROM r
), p AS (
  SELECT run_id, kind, as_of,
    CASE WHEN kind = 'weekly' THEN make_timestamptz(year(wk), month(wk), day(wk), 0, 0, 0, 'America/Mexico_City')
         WHEN kind = 'range' AND di IS NOT NULL THEN make_timestamptz(year(di), month(di), day(di), 0, 0, 0, 'America/Mexico_City')
    END AS start_ts,
    CASE WHEN kind = 'weekly' THEN make_timestamptz(year(wk + 6), month(wk + 6), day(wk + 6), 23, 59, 59, 'America/Mexico_City')
         WHEN kind = 'range' AND df IS NOT NULL THEN make_timestamptz(year(df), month(df), day(df), 23, 59, 59, 'America/Mexico_City')
    END AS end_ts
  FROM d
)
, runs AS (
  SELECT run_id, kind = 'range' AS match_end, epoch_ms(start_ts) AS start_ms, epoch_ms(end_ts) AS end_ms,
         strftime(timezone('UTC', start_ts), '%Y-%m-%dT%H:%M:%S.000Z') AS start_iso,
         strftime(timezone('UTC', end_ts), '%Y-%m-%dT%H:%M:%S.000Z') AS end_iso,
         timezone('UTC', end_ts) - INTERVAL 6 HOUR AS fecha_corte
  FROM p WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND start_ts <= end_ts
), groups AS (
  SELECT id AS parentTagId, name AS parentTagName FROM org_tags WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')
), ev AS (
  SELECT tagId, startTime, endTime, tagScore, driveTimeMilliseconds AS t, driveDistanceMeters AS m,
         bh.behaviorType AS evento, bh.count AS cnt
  FROM (SELECT *, UNNEST(behaviors) AS bh FROM safety_scores)
  UNION ALL
  SELECT tagId, startTime, endTime, tagScore, driveTimeMilliseconds, driveDistanceMeters, 'maxSpeed', NULL
  FROM (SELECT *, UNNEST(speeding) AS sp FROM safety_scores) WHERE sp.speedingType = 'maxSpeed'
), matrix AS (
  SELECT r.run_id, e.tagId AS parentTagId, e.tagScore AS parentTagScore,
    CASE WHEN e.t >= 0 THEN ((e.t + 1800) // 3600) / 1000.0 ELSE -(((-e.t) + 1800) // 3600) / 1000.0 END AS DriveDistanceHours,
    e.m / 1000.0 AS DriveDistanceKilometers,
    CAST(SUM(CASE WHEN e.evento = 'harshAcceleration' THEN COALESCE(e.cnt, 0) END) AS BIGINT) AS harshAcceleration,
    CAST(SUM(CASE WHEN e.evento = 'harshBraking' THEN COALESCE(e.cnt, 0) END) AS BIGINT) AS harshBraking,
    CAST(SUM(CASE WHEN e.evento = 'harshTurn' THEN COALESCE(e.cnt, 0) END) AS BIGINT) AS harshTurn,
    CAST(SUM(CASE WHEN e.evento = 'crash' THEN COALESCE(e.cnt, 0) END) AS BIGINT) AS crash,
    CAST(SUM(CASE WHEN e.evento = 'rollingStop' THEN COALESCE(e.cnt, 0) END) AS BIGINT) AS rollingStop,
    CAST(SUM(CASE WHEN e.evento = 'followingDistance' THEN COALESCE(e.cnt, 0) END) AS BIGINT) AS followingDistance,
    CAST(SUM(CASE WHEN e.evento = 'inattentiveDriving' THEN COALESCE(e.cnt, 0) END) AS BIGINT) AS inattentiveDriving,
    CAST(SUM(CASE WHEN e.evento = 'mobileUsage' THEN COALESCE(e.cnt, 0) END) AS BIGINT) AS mobileUsage,
    CAST(SUM(CASE WHEN e.evento = 'maxSpeed' THEN COALESCE(e.cnt, 0) END) AS BIGINT) AS maxSpeed
  FROM runs r JOIN ev e ON e.startTime = r.start_iso AND (NOT r.match_end OR e.endTime = r.end_iso)
  WHERE e.evento IS NOT NULL
  GROUP BY r.run_id, e.tagId, e.tagScore, 4, 5
), attributed AS (
  SELECT v.id AS vehicleId, g.parentTagName
  FROM fleet_vehicles v JOIN (SELECT DISTINCT * FROM groups) g ON v.tags[1].parentTagId = g.parentTagId
), trips AS (
  SELECT vehicleId, driverId, TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS s
  FROM vehicle_trips
), ratio AS (
  SELECT r.run_id, a.parentTagName,
         CAST(SUM(CASE WHEN t.driverId = '0' THEN 0 ELSE 1 END) AS BIGINT) AS viajesAsignados,
         CAST(COUNT(*) AS BIGINT) AS totalViajes
  FROM runs r JOIN trips t ON t.s BETWEEN r.start_ms AND r.end_ms
  JOIN attributed a ON t.vehicleId = a.vehicleId
  GROUP BY r.run_id, a.parentTagName
)
SELECT r.run_id, g.parentTagId, g.parentTagName, m.parentTagScore, m.DriveDistanceHours, m.DriveDistanceKilometers,
       m.harshAcceleration, m.harshBraking, m.harshTurn, m.crash, m.rollingStop, m.followingDistance,
       m.inattentiveDriving, m.mobileUsage, m.maxSpeed, q.viajesAsignados, q.totalViajes,
       q.viajesAsignados / q.totalViajes AS proporcionAsignados, r.fecha_corte
FROM runs r CROSS JOIN groups g
LEFT JOIN matrix m ON m.run_id = r.run_id AND m.parentTagId = g.parentTagId
LEFT JOIN ratio q ON q.run_id = r.run_id AND q.parentTagName = g.parentTagName
