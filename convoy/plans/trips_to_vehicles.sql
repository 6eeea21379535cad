-- Trips of the local week of 2022-12-05 with their assignment flag and group name.
WITH groups AS (SELECT DISTINCT id AS parentTagId, name AS parentTagName FROM org_tags WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')),
a AS (
  SELECT v.id AS vehicleId, g.parentTagName
  FROM fleet_vehicles v JOIN groups g ON v.tags[1].parentTagId = g.parentTagId
)
SELECT t.vehicleId, t.startMs, t.endMs, t.driverId,
       CAST(CASE WHEN t.driverId = '0' THEN 0 ELSE 1 END AS INTEGER) AS indicador, a.parentTagName
FROM vehicle_trips t LEFT JOIN a ON t.vehicleId = a.vehicleId
WHERE TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) BETWEEN epoch_ms(make_timestamptz(2022, 12, 5, 0, 0, 0, 'America/Mexico_City')) AND epoch_ms(make_timestamptz(2022, 12, 11, 23, 59, 59, 'America/Mexico_City'))
