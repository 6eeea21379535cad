-- Trips whose vehicle is missing from the vehicle list, per vehicle ID.
WITH t AS (
  SELECT vehicleId, TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS s
  FROM vehicle_trips
  WHERE vehicleId NOT IN (SELECT id FROM fleet_vehicles)
)
SELECT vehicleId, CAST(COUNT(*) AS BIGINT) AS trips,
       make_timestamptz(MIN(s) * 1000) AS first_start, make_timestamptz(MAX(s) * 1000) AS last_start
FROM t GROUP BY vehicleId
