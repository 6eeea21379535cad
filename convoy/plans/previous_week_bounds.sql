-- For every run request, the last complete local week before as_of.
WITH r AS (
  SELECT run_id, as_of, CAST(timezone('America/Mexico_City', as_of) AS DATE) AS today FROM run_requests
), d AS (
  SELECT *, CAST(today - (isodow(today) - 1 + 7) * INTERVAL 1 DAY AS DATE) AS wk FROM r
)
SELECT run_id, as_of,
       make_timestamptz(year(wk), month(wk), day(wk), 0, 0, 0, 'America/Mexico_City') AS start_ts,
       make_timestamptz(year(wk + 6), month(wk + 6), day(wk + 6), 23, 59, 59, 'America/Mexico_City') AS end_ts
FROM d
