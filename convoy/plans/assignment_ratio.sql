-- Assigned and total trips per group name for the local week of 2022-12-05.
WITH groups AS (SELECT DISTINCT id AS parentTagId, name AS parentTagName FROM org_tags WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')),
a AS (
  SELECT v.id AS vehicleId, g.parentTagName
  FROM fleet_vehicles v JOIN groups g ON v.tags[1].parentTagId = g.parentTagId
),
t AS (SELECT vehicleId, driverId FROM vehicle_trips WHERE TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) BETWEEN epoch_ms(make_timestamptz(2022, 12, 5, 0, 0, 0, 'America/Mexico_City')) AND epoch_ms(make_timestamptz(2022, 12, 11, 23, 59, 59, 'America/Mexico_City')))
SELECT a.parentTagName,
       CAST(SUM(CASE WHEN t.driverId = '0' THEN 0 ELSE 1 END) AS BIGINT) AS viajesAsignados,
       CAST(COUNT(*) AS BIGINT) AS totalViajes,
       SUM(CASE WHEN t.driverId = '0' THEN 0 ELSE 1 END) / COUNT(*) AS proporcionAsignados
FROM t JOIN a ON t.vehicleId = a.vehicleId
GROUP BY a.parentTagName
