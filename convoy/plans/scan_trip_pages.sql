-- Trip records of the good trips pages, stamped with the requested vehicle.
WITH j AS (
  SELECT page_id, request_key, period_start, period_end,
         from_json(body, '{"trips": [{"startMs": "VARCHAR", "endMs": "VARCHAR", "driverId": "VARCHAR"}]}') AS j
  FROM api_pages
  WHERE resource = 'trips' AND status = 200 AND error IS NULL AND body IS NOT NULL
    AND COALESCE(TRY(json_valid(body)), false)
), r AS (
  SELECT page_id, request_key, period_start, period_end,
         generate_subscripts(j.trips, 1) - 1 AS record_no, UNNEST(j.trips) AS r FROM j
)
SELECT page_id, CAST(record_no AS INTEGER) AS record_no, request_key AS vehicleId, period_start, period_end,
       r.startMs AS startMs, r.endMs AS endMs, r.driverId AS driverId
FROM r
