-- Which real drivers drove which vehicles, how often and over what span.
WITH t AS (
  SELECT driverId, vehicleId, TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS s
  FROM vehicle_trips WHERE driverId IS NOT NULL AND driverId <> '' AND driverId <> '0'
)
SELECT driverId, vehicleId, CAST(COUNT(*) AS BIGINT) AS trips,
       make_timestamptz(MIN(s) * 1000) AS first_start, make_timestamptz(MAX(s) * 1000) AS last_start
FROM t GROUP BY driverId, vehicleId
