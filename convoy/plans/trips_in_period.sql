-- Trips starting in the local week of 2022-12-05, with start and end as instants.
SELECT vehicleId, startMs,
       make_timestamptz(TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) * 1000) AS start_ts,
       make_timestamptz(TRY_CAST(regexp_extract(endMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) * 1000) AS end_ts,
       driverId, landedAt
FROM vehicle_trips
WHERE TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) BETWEEN epoch_ms(make_timestamptz(2022, 12, 5, 0, 0, 0, 'America/Mexico_City')) AND epoch_ms(make_timestamptz(2022, 12, 11, 23, 59, 59, 'America/Mexico_City'))
