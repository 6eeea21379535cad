-- Per week, trips that landed more than 24 hours after the week's end.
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
, d AS (
  SELECT week_start,
         (epoch_us(landedAt) - epoch_us(make_timestamptz(year(week_start + 6), month(week_start + 6),
              day(week_start + 6), 23, 59, 59, 'America/Mexico_City'))) / 3600000000.0 AS delay_h
  FROM t
)
SELECT week_start, CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(CASE WHEN delay_h > 24 THEN 1 ELSE 0 END) AS BIGINT) AS late_trips,
       SUM(CASE WHEN delay_h > 24 THEN 1 ELSE 0 END) / COUNT(*) AS late_share,
       MAX(CASE WHEN delay_h > 24 THEN delay_h END) AS max_delay_hours
FROM d GROUP BY week_start
