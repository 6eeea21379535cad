-- Trip totals per vehicle and local day; each start counts once, with its latest landing's values.
WITH rows AS (
    SELECT *, TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS start_ms,
           TRY_CAST(regexp_extract(endMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS end_ms
    FROM vehicle_trips
), dated AS (
    SELECT *, CAST(timezone('America/Mexico_City', make_timestamptz(start_ms * 1000)) AS DATE) AS day,
           row_number() OVER (PARTITION BY vehicleId, start_ms ORDER BY landedAt DESC, endMs NULLS LAST, driverId NULLS LAST, distanceMeters NULLS LAST) AS n
    FROM rows WHERE start_ms IS NOT NULL
)
SELECT vehicleId, day, count(*) AS landed_rows, count(*) FILTER (driverId IS DISTINCT FROM '0') AS assigned_rows,
       count(*) FILTER (n = 1) AS trips, count(*) FILTER (n = 1 AND driverId IS DISTINCT FROM '0') AS assigned_trips,
       coalesce(sum(distanceMeters) FILTER (n = 1), 0) / 1000 AS km,
       coalesce(sum(end_ms - start_ms) FILTER (n = 1 AND end_ms >= start_ms), 0) / 3600000 AS hours,
       max(landedAt) AS last_landed_at
FROM dated GROUP BY ALL
