-- Each group name's weekly assigned share next to the share seven days earlier.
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
, w AS (
  SELECT a.parentTagName, t.week_start,
         SUM(CASE WHEN t.driverId = '0' THEN 0 ELSE 1 END) / COUNT(*) AS ratio
  FROM t JOIN a ON t.vehicleId = a.vehicleId GROUP BY 1, 2
)
SELECT w.parentTagName, w.week_start, w.ratio, p.ratio AS prev_ratio, w.ratio - p.ratio AS change
FROM w LEFT JOIN w p ON p.parentTagName = w.parentTagName AND p.week_start = w.week_start - 7
