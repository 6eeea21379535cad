-- Per group name and week, the five vehicles with most unassigned trips.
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
, v AS (
  SELECT a.parentTagName, t.week_start, t.vehicleId,
         CAST(SUM(CASE WHEN t.driverId = '0' THEN 1 ELSE 0 END) AS BIGINT) AS unassigned,
         CAST(COUNT(*) AS BIGINT) AS trips
  FROM t JOIN a ON t.vehicleId = a.vehicleId GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY parentTagName, week_start
                                    ORDER BY unassigned DESC, vehicleId ASC) AS INTEGER) AS rank
  FROM v WHERE unassigned >= 1
)
SELECT parentTagName, week_start, rank, vehicleId, unassigned, trips FROM r WHERE rank <= 5
