-- Stored trip counts of each loaded week against what the trips give today.
WITH a AS (
  SELECT v.id AS vehicleId, g.parentTagName
  FROM fleet_vehicles v
  JOIN (SELECT DISTINCT id, name AS parentTagName FROM org_tags WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')) g
    ON v.tags[1].parentTagId = g.id
), t AS (
  SELECT vehicleId, driverId, TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS s
  FROM vehicle_trips
), stored AS (
  SELECT DISTINCT fecha_corte, parentTagId, parentTagName, viajesAsignados AS stored_assigned,
         totalViajes AS stored_total, CAST(fecha_corte AS DATE) AS sunday
  FROM report_history
), weeks AS (
  SELECT DISTINCT sunday,
         epoch_ms(make_timestamptz(year(sunday - 6), month(sunday - 6), day(sunday - 6), 0, 0, 0, 'America/Mexico_City')) AS s0,
         epoch_ms(make_timestamptz(year(sunday), month(sunday), day(sunday), 23, 59, 59, 'America/Mexico_City')) AS s1
  FROM stored
), cur AS (
  SELECT w.sunday, a.parentTagName,
         CAST(SUM(CASE WHEN t.driverId = '0' THEN 0 ELSE 1 END) AS BIGINT) AS current_assigned,
         CAST(COUNT(*) AS BIGINT) AS current_total
  FROM weeks w JOIN t ON t.s BETWEEN w.s0 AND w.s1 JOIN a ON a.vehicleId = t.vehicleId
  GROUP BY 1, 2
)
SELECT s.fecha_corte, s.parentTagId, s.parentTagName, s.stored_assigned, s.stored_total,
       c.current_assigned, c.current_total, c.current_total - s.stored_total AS delta_total
FROM stored s LEFT JOIN cur c ON c.sunday = s.sunday AND c.parentTagName = s.parentTagName
