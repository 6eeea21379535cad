-- Each vehicle's part in the change of its group's assigned share against the week before.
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
, c AS (
  SELECT a.parentTagName, t.week_start, t.vehicleId, count(*) AS trips, count(*) FILTER (t.driverId IS DISTINCT FROM '0') AS assigned
  FROM t JOIN a ON t.vehicleId = a.vehicleId GROUP BY ALL
), g AS (
  SELECT parentTagName, week_start, CAST(sum(trips) AS BIGINT) AS n, CAST(sum(assigned) AS BIGINT) AS k FROM c GROUP BY ALL
), pairs AS (
  SELECT x.parentTagName, x.week_start, x.n, x.k, y.n AS m, y.k AS j, (x.k / x.n + y.k / y.n) / 2 AS r
  FROM g x JOIN g y ON x.parentTagName = y.parentTagName AND y.week_start = x.week_start - 7
), v AS (
  SELECT parentTagName, week_start, vehicleId FROM c UNION SELECT parentTagName, CAST(week_start + 7 AS DATE), vehicleId FROM c
), full_counts AS (
  SELECT p.*, v.vehicleId, coalesce(x.trips, 0) AS trips, coalesce(x.assigned, 0) AS assigned,
         coalesce(y.trips, 0) AS prev_trips, coalesce(y.assigned, 0) AS prev_assigned
  FROM pairs p JOIN v USING (parentTagName, week_start)
  LEFT JOIN c x ON x.parentTagName = p.parentTagName AND x.week_start = p.week_start AND x.vehicleId = v.vehicleId
  LEFT JOIN c y ON y.parentTagName = p.parentTagName AND y.week_start = p.week_start - 7 AND y.vehicleId = v.vehicleId
)
SELECT parentTagName, week_start, vehicleId, trips, assigned, prev_trips, prev_assigned,
       round((assigned - r * trips) / n - (prev_assigned - r * prev_trips) / m, 9) AS contribution
FROM full_counts
