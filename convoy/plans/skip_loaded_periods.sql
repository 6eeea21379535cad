-- Valid run requests whose cutoff the report table does not hold, lowest run_id per cutoff.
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
         WHEN kind = 'range' AND di IS NOT NULL THEN make_timestamptz(year(di), month(di), day(di), 0, 0, 0, 'America/Mexico_City')
    END AS start_ts,
    CASE WHEN kind = 'weekly' THEN make_timestamptz(year(wk + 6), month(wk + 6), day(wk + 6), 23, 59, 59, 'America/Mexico_City')
         WHEN kind = 'range' AND df IS NOT NULL THEN make_timestamptz(year(df), month(df), day(df), 23, 59, 59, 'America/Mexico_City')
    END AS end_ts
  FROM d
)
, v AS (
  SELECT run_id, start_ts, end_ts, timezone('America/Mexico_City', end_ts) AS fecha_corte
  FROM p WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND start_ts <= end_ts
), loaded AS (
  SELECT DISTINCT CAST(fecha_corte AS DATE) AS d FROM report_history
  WHERE strftime(fecha_corte, '%H:%M:%S') IN ('22:59:59', '23:59:59')
), keep AS (
  SELECT * FROM v WHERE CAST(fecha_corte AS DATE) NOT IN (SELECT d FROM loaded)
)
SELECT run_id, start_ts AS period_start, end_ts AS period_end, fecha_corte
FROM keep k WHERE run_id = (SELECT MIN(run_id) FROM keep k2 WHERE k2.fecha_corte = k.fecha_corte)
