-- Per vehicle, idle time between consecutive trips.
WITH i AS (
  SELECT DISTINCT vehicleId, TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS s,
         TRY_CAST(regexp_extract(endMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS e
  FROM vehicle_trips
), v AS (SELECT * FROM i WHERE s IS NOT NULL AND e >= s)
, g AS (
  SELECT vehicleId, s - MAX(e) OVER (PARTITION BY vehicleId ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
  FROM v
)
SELECT vehicleId, CAST(COUNT(*) AS BIGINT) AS intervals, CAST(COUNT(CASE WHEN gap > 0 THEN 1 END) AS BIGINT) AS gaps,
       COALESCE(SUM(CASE WHEN gap > 0 THEN gap END), 0) / 3600000.0 AS idle_hours,
       MAX(CASE WHEN gap > 0 THEN gap END) / 3600000.0 AS max_idle_hours
FROM g GROUP BY vehicleId
