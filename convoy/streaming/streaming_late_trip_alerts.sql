-- Weeks with trips that landed more than a day after the week's end.
WITH t AS (
  SELECT landedAt, TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS s FROM vehicle_trips
), w AS (
  SELECT landedAt, CAST(date_trunc('week', CAST(timezone('America/Mexico_City', make_timestamptz(s * 1000)) AS DATE)) AS DATE) AS week_start
  FROM t WHERE s IS NOT NULL
)
SELECT week_start, CAST(COUNT(*) AS BIGINT) AS late_trips, MIN(landedAt) AS first_late_landed_at
FROM w
WHERE landedAt > make_timestamptz(year(week_start + 6), month(week_start + 6), day(week_start + 6), 23, 59, 59, 'America/Mexico_City') + INTERVAL 24 HOUR
GROUP BY week_start
