-- Inclusive local bounds of every range request, both NULL if either date is missing or impossible.
WITH r AS (
  SELECT *, CAST(timezone('America/Mexico_City', as_of) AS DATE) AS today,
         TRY_CAST(printf('%04d-%02d-%02d', ano_i, mes_i, dia_i) AS DATE) AS di,
         TRY_CAST(printf('%04d-%02d-%02d', ano_f, mes_f, dia_f) AS DATE) AS df
  FROM run_requests
), d AS (
  SELECT *, CAST(today - (isodow(today) - 1 + 7) * INTERVAL 1 DAY AS DATE) AS wk FROM r
), p AS (
  SELECT run_id, kind, as_of,
    CASE WHEN kind = 'weekly' THEN make_timestamptz(year(wk), month(wk), day(wk), 0, 0, 0, 'America/Mexico_City')
         WHEN kind = 'range' AND di IS NOT NULL AND df IS NOT NULL THEN make_timestamptz(year(di), month(di), day(di), 0, 0, 0, 'America/Mexico_City')
    END AS start_ts,
    CASE WHEN kind = 'weekly' THEN make_timestamptz(year(wk + 6), month(wk + 6), day(wk + 6), 23, 59, 59, 'America/Mexico_City')
         WHEN kind = 'range' AND di IS NOT NULL AND df IS NOT NULL THEN make_timestamptz(year(df), month(df), day(df), 23, 59, 59, 'America/Mexico_City')
    END AS end_ts
  FROM d
)
SELECT run_id, start_ts, end_ts, COALESCE(start_ts <= end_ts, false) AS valid FROM p WHERE kind = 'range'
