-- Trips without a driver, with the drivers of the vehicle's trips just before and after (brute force).
WITH i AS (
  SELECT DISTINCT vehicleId, driverId, TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS s,
         TRY_CAST(regexp_extract(endMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS e
  FROM vehicle_trips
), v AS (SELECT * FROM i WHERE s IS NOT NULL AND e >= s)
, q AS (SELECT DISTINCT vehicleId, s, e FROM v WHERE driverId = '0')
, d AS (SELECT * FROM v WHERE driverId <> '' AND driverId <> '0')
, near AS (
  SELECT q.*, (SELECT MAX(d.e) FROM d WHERE d.vehicleId = q.vehicleId AND d.e <= q.s) AS pe,
         (SELECT MIN(d.s) FROM d WHERE d.vehicleId = q.vehicleId AND d.s >= q.e) AS ns
  FROM q
), named AS (
  SELECT near.*,
    (SELECT CASE WHEN COUNT(DISTINCT driverId) = 1 THEN MIN(driverId) END FROM d WHERE d.vehicleId = near.vehicleId AND d.e = pe) AS p,
    (SELECT CASE WHEN COUNT(DISTINCT driverId) = 1 THEN MIN(driverId) END FROM d WHERE d.vehicleId = near.vehicleId AND d.s = ns) AS n
  FROM near
)
SELECT vehicleId, make_timestamptz(s * 1000) AS start_ts, make_timestamptz(e * 1000) AS end_ts, p AS previous_driver,
       n AS next_driver, CASE WHEN p = n THEN p END AS suggested_driver,
       (s - pe) / 3600000.0 AS gap_before_hours, (ns - e) / 3600000.0 AS gap_after_hours
FROM named
