-- Connected components of the drove-this-vehicle graph by recursive reachability.
WITH RECURSIVE e AS (
  SELECT DISTINCT driverId, vehicleId FROM vehicle_trips
  WHERE driverId IS NOT NULL AND driverId <> '' AND driverId <> '0'
), reach(v, v2) AS (
  SELECT DISTINCT vehicleId, vehicleId FROM e
  UNION
  SELECT r.v, e2.vehicleId FROM reach r JOIN e e1 ON e1.vehicleId = r.v2 JOIN e e2 ON e2.driverId = e1.driverId
), pool AS (SELECT v AS vehicleId, MIN(v2) AS pool_id FROM reach GROUP BY v),
nodes AS (
  SELECT 'vehicle' AS node_type, vehicleId AS node_id, pool_id FROM pool
  UNION ALL
  SELECT DISTINCT 'driver', e.driverId, p.pool_id FROM e JOIN pool p ON p.vehicleId = e.vehicleId
), sizes AS (
  SELECT pool_id, CAST(SUM(CASE WHEN node_type = 'vehicle' THEN 1 ELSE 0 END) AS BIGINT) AS pool_vehicles,
         CAST(SUM(CASE WHEN node_type = 'driver' THEN 1 ELSE 0 END) AS BIGINT) AS pool_drivers
  FROM nodes GROUP BY pool_id
)
SELECT n.node_type, n.node_id, n.pool_id, s.pool_vehicles, s.pool_drivers FROM nodes n JOIN sizes s USING (pool_id)
