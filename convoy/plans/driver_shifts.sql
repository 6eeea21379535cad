-- Each real driver's trips grouped into shifts split by breaks over four hours.
WITH i AS (
  SELECT DISTINCT vehicleId, driverId, TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS s,
         TRY_CAST(regexp_extract(endMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS e
  FROM vehicle_trips WHERE driverId IS NOT NULL AND driverId <> '' AND driverId <> '0'
), v AS (SELECT * FROM i WHERE s IS NOT NULL AND e >= s),
p AS (
  SELECT *, MAX(e) OVER (PARTITION BY driverId ORDER BY s, e, vehicleId ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
  FROM v
), n AS (
  SELECT *, SUM(CASE WHEN pe IS NULL OR s > pe + 14400000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY driverId ORDER BY s, e, vehicleId ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shift_no
  FROM p
)
SELECT driverId, CAST(shift_no AS INTEGER) AS shift_no, make_timestamptz(MIN(s) * 1000) AS shift_start,
       make_timestamptz(MAX(e) * 1000) AS shift_end, CAST(COUNT(*) AS BIGINT) AS trips,
       SUM(e - s) / 3600000.0 AS drive_hours
FROM n GROUP BY driverId, shift_no
