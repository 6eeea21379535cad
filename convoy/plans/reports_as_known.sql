-- Each group's assigned share per requested run, from the trips landed by then and from all.
WITH r AS (
  SELECT run_id, as_of, kind, timezone('America/Mexico_City', as_of)::DATE AS today,
         TRY_CAST(printf('%04d-%02d-%02d', ano_i, mes_i, dia_i) AS DATE) AS d1,
         TRY_CAST(printf('%04d-%02d-%02d', ano_f, mes_f, dia_f) AS DATE) AS d2
  FROM run_requests
), p AS (
  SELECT run_id, as_of,
         CASE kind WHEN 'weekly' THEN date_trunc('week', today)::DATE - 7 WHEN 'range' THEN d1 END AS first_day,
         CASE kind WHEN 'weekly' THEN date_trunc('week', today)::DATE - 1 WHEN 'range' THEN d2 END AS last_day
  FROM r
), b AS (
  SELECT run_id, as_of, epoch_ms(timezone('America/Mexico_City', first_day::TIMESTAMP)) AS lo,
         epoch_ms(timezone('America/Mexico_City', last_day::TIMESTAMP + INTERVAL 86399 SECOND)) AS hi
  FROM p WHERE first_day <= last_day
), g AS (
  SELECT DISTINCT id, name FROM org_tags
  WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')
), v AS (
  SELECT f.id AS vehicleId, g.name AS parentTagName FROM fleet_vehicles f JOIN g ON f.tags[1].parentTagId = g.id
), t AS (
  SELECT v.parentTagName, TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS s,
         CASE WHEN driverId = '0' THEN 0 ELSE 1 END AS assigned, landedAt
  FROM vehicle_trips JOIN v USING (vehicleId)
), c AS (
  SELECT run_id, parentTagName,
         CAST(COALESCE(SUM(assigned) FILTER (landedAt <= as_of), 0) AS BIGINT) AS known_assigned,
         COUNT(*) FILTER (landedAt <= as_of) AS known_total,
         CAST(SUM(assigned) AS BIGINT) AS final_assigned, COUNT(*) AS final_total
  FROM b JOIN t ON s BETWEEN lo AND hi GROUP BY run_id, parentTagName
)
SELECT run_id, parentTagName, known_assigned, known_total, known_assigned / NULLIF(known_total, 0) AS known_ratio,
       final_assigned, final_total, final_assigned / final_total AS final_ratio
FROM c
