-- Pairs of trips that one real driver made in two vehicles at once.
WITH t AS (
  SELECT DISTINCT vehicleId, driverId, TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS s,
         TRY_CAST(regexp_extract(endMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS e
  FROM vehicle_trips WHERE driverId NOT IN ('', '0')
)
SELECT a.driverId, a.vehicleId AS vehicle_a, make_timestamptz(a.s * 1000) AS start_a, make_timestamptz(a.e * 1000) AS end_a,
       b.vehicleId AS vehicle_b, make_timestamptz(b.s * 1000) AS start_b, make_timestamptz(b.e * 1000) AS end_b,
       (least(a.e, b.e) - greatest(a.s, b.s)) / 60000 AS overlap_minutes
FROM t a JOIN t b ON a.driverId = b.driverId AND a.vehicleId < b.vehicleId AND least(a.e, b.e) > greatest(a.s, b.s)
WHERE a.e >= a.s AND b.e >= b.s
