-- Per group name and each of the 26 weeks from 2022-08-01, the share of vehicles that made a trip.
WITH t0 AS (
  SELECT *, TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS s,
            TRY_CAST(regexp_extract(endMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS e
  FROM vehicle_trips
), t1 AS (
  SELECT *, CAST(timezone('America/Mexico_City', make_timestamptz(s * 1000)) AS DATE) AS local_date
  FROM t0 WHERE s IS NOT NULL
), t AS (
  SELECT *, CAST(date_trunc('week', local_date) AS DATE) AS week_start,
         CASE WHEN e >= s THEN e - s END AS dur
  FROM t1
), a AS (
  SELECT v.id AS vehicleId, g.parentTagName
  FROM fleet_vehicles v
  JOIN (SELECT DISTINCT id, name AS parentTagName FROM org_tags WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')) g
    ON v.tags[1].parentTagId = g.id
)
, names AS (SELECT DISTINCT name AS parentTagName FROM org_tags WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')),
fleet AS (SELECT parentTagName, COUNT(*) AS vehicles FROM a GROUP BY 1),
weeks AS (SELECT CAST(w AS DATE) AS week_start FROM range(DATE '2022-08-01', DATE '2023-01-30', INTERVAL 7 DAY) r(w)),
active AS (
  SELECT a.parentTagName, t.week_start, COUNT(DISTINCT t.vehicleId) AS n
  FROM t JOIN a ON t.vehicleId = a.vehicleId GROUP BY 1, 2
)
SELECT n.parentTagName, w.week_start, CAST(COALESCE(f.vehicles, 0) AS BIGINT) AS vehicles,
       CAST(COALESCE(x.n, 0) AS BIGINT) AS active_vehicles,
       CASE WHEN COALESCE(f.vehicles, 0) > 0 THEN COALESCE(x.n, 0) / f.vehicles END AS utilization
FROM names n CROSS JOIN weeks w
LEFT JOIN fleet f ON f.parentTagName = n.parentTagName
LEFT JOIN active x ON x.parentTagName = n.parentTagName AND x.week_start = w.week_start
