-- Trips, assigned trips and their share per group name and week, over all trips.
WITH t AS (
  SELECT vehicleId, driverId, TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS s
  FROM vehicle_trips
), w AS (
  SELECT *, CAST(date_trunc('week', CAST(timezone('America/Mexico_City', make_timestamptz(s * 1000)) AS DATE)) AS DATE) AS week_start
  FROM t WHERE s IS NOT NULL
), a AS (
  SELECT v.id AS vehicleId, g.parentTagName
  FROM fleet_vehicles v
  JOIN (SELECT DISTINCT id, name AS parentTagName FROM org_tags WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')) g ON v.tags[1].parentTagId = g.id
)
SELECT a.parentTagName, w.week_start, CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(CASE WHEN w.driverId = '0' THEN 0 ELSE 1 END) AS BIGINT) AS assigned,
       SUM(CASE WHEN w.driverId = '0' THEN 0 ELSE 1 END) / COUNT(*) AS ratio
FROM w JOIN a ON a.vehicleId = w.vehicleId GROUP BY 1, 2
