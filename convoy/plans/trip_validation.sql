-- Trip rows with each problem that applies, one row per row and problem.
WITH t AS (
  SELECT *, TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS s,
            TRY_CAST(regexp_extract(endMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS e,
            vehicleId IN (SELECT id FROM fleet_vehicles) AS known
  FROM vehicle_trips
)
SELECT vehicleId, startMs, endMs, driverId, landedAt, 'no_start' AS reason FROM t WHERE s IS NULL
UNION ALL SELECT vehicleId, startMs, endMs, driverId, landedAt, 'no_end' FROM t WHERE e IS NULL
UNION ALL SELECT vehicleId, startMs, endMs, driverId, landedAt, 'end_before_start' FROM t WHERE e < s
UNION ALL SELECT vehicleId, startMs, endMs, driverId, landedAt, 'unknown_vehicle' FROM t WHERE NOT known
UNION ALL SELECT vehicleId, startMs, endMs, driverId, landedAt, 'empty_driver' FROM t WHERE driverId = ''
