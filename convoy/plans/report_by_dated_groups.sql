-- Reports of all weeks from 2022-08-01 to 2023-01-29, each trip counted for the group its vehicle belonged to when it started.
WITH weeks AS (
  SELECT CAST(UNNEST(generate_series(DATE '2022-08-01', DATE '2023-01-23', INTERVAL 7 DAY)) AS DATE) AS wk
), p AS (
  SELECT make_timestamptz(year(wk), month(wk), day(wk), 0, 0, 0, 'America/Mexico_City') AS start_ts,
         make_timestamptz(year(wk + 6), month(wk + 6), day(wk + 6), 23, 59, 59, 'America/Mexico_City') AS end_ts
  FROM weeks
), runs AS (
  SELECT epoch_ms(start_ts) AS run_id, false AS match_end, epoch_ms(start_ts) AS start_ms, epoch_ms(end_ts) AS end_ms,
         strftime(timezone('UTC', start_ts), '%Y-%m-%dT%H:%M:%S.000Z') AS start_iso,
         strftime(timezone('UTC', end_ts), '%Y-%m-%dT%H:%M:%S.000Z') AS end_iso,
         timezone('UTC', end_ts) - INTERVAL 6 HOUR AS fecha_corte
  FROM p
), body AS (
  SELECT page_id, fetched_at, CAST(json_extract(body, '$.data') AS JSON[]) AS data
  FROM api_pages WHERE resource = 'vehicles' AND status = 200 AND body IS NOT NULL
), rec AS (
  SELECT page_id, fetched_at, UNNEST(range(len(data))) AS n, UNNEST(data) AS r FROM body
), versions AS (
  SELECT r ->> '$.id' AS vehicleId, r ->> '$.tags[0].id' AS tagId, r ->> '$.tags[0].parentTagId' AS parentTagId,
         fetched_at AS since, 1 AS landed, page_id, n FROM rec
  UNION ALL
  SELECT id, tags[1].id, tags[1].parentTagId, updatedAtTime, 0, 0, 0 FROM fleet_vehicles
), one AS (
  SELECT * FROM versions WHERE vehicleId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicleId, since ORDER BY landed DESC, page_id DESC, n DESC) = 1
), marked AS (
  SELECT *, row_number() OVER w = 1 OR tagId IS DISTINCT FROM lag(tagId) OVER w
         OR parentTagId IS DISTINCT FROM lag(parentTagId) OVER w AS opens
  FROM one WINDOW w AS (PARTITION BY vehicleId ORDER BY since)
), spans AS (
  SELECT vehicleId, parentTagId, lead(epoch_us(since)) OVER w AS until, row_number() OVER w = 1 AS earliest, epoch_us(since) AS since
  FROM marked WHERE opens WINDOW w AS (PARTITION BY vehicleId ORDER BY since)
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
), trips AS (
  SELECT vehicleId, driverId, TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS s
  FROM vehicle_trips
), ratio AS (
  SELECT r.run_id, a.parentTagName,
         CAST(SUM(CASE WHEN t.driverId = '0' THEN 0 ELSE 1 END) AS BIGINT) AS viajesAsignados,
         CAST(COUNT(*) AS BIGINT) AS totalViajes
  FROM runs r JOIN trips t ON t.s BETWEEN r.start_ms AND r.end_ms
  JOIN spans h ON t.vehicleId = h.vehicleId AND (h.earliest OR h.since <= t.s * 1000) AND (h.until IS NULL OR t.s * 1000 < h.until)
  JOIN (SELECT DISTINCT * FROM groups) a ON a.parentTagId = h.parentTagId
  GROUP BY r.run_id, a.parentTagName
)
SELECT g.parentTagId, g.parentTagName, m.parentTagScore, m.DriveDistanceHours, m.DriveDistanceKilometers,
       m.harshAcceleration, m.harshBraking, m.harshTurn, m.crash, m.rollingStop, m.followingDistance,
       m.inattentiveDriving, m.mobileUsage, m.maxSpeed, q.viajesAsignados, q.totalViajes,
       q.viajesAsignados / q.totalViajes AS proporcionAsignados, r.fecha_corte
FROM runs r CROSS JOIN groups g
LEFT JOIN matrix m ON m.run_id = r.run_id AND m.parentTagId = g.parentTagId
LEFT JOIN ratio q ON q.run_id = r.run_id AND q.parentTagName = g.parentTagName
