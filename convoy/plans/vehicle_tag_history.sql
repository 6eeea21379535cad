-- Spans of each vehicle's first tag and parent, from the vehicle table and all landed vehicle records.
WITH body AS (
  SELECT page_id, fetched_at, CAST(json_extract(body, '$.data') AS JSON[]) AS data
  FROM api_pages WHERE resource = 'vehicles' AND status = 200 AND body IS NOT NULL
), rec AS (
  SELECT page_id, fetched_at, UNNEST(range(len(data))) AS n, UNNEST(data) AS r FROM body
), versions AS (
  SELECT r ->> '$.id' AS vehicleId, r ->> '$.tags[0].id' AS tagId, r ->> '$.tags[0].parentTagId' AS parentTagId,
         fetched_at AS since, 1 AS landed, page_id, n FROM rec
  UNION ALL
  SELECT id, tags[1].id, tags[1].parentTagId, updatedAtTime, 0, 0, 0 FROM fleet_vehicles
), one AS (
  SELECT * FROM versions WHERE vehicleId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicleId, since ORDER BY landed DESC, page_id DESC, n DESC) = 1
), marked AS (
  SELECT *, row_number() OVER w = 1 OR tagId IS DISTINCT FROM lag(tagId) OVER w
         OR parentTagId IS DISTINCT FROM lag(parentTagId) OVER w AS opens
  FROM one WINDOW w AS (PARTITION BY vehicleId ORDER BY since)
)
SELECT vehicleId, tagId, parentTagId, since AS valid_from, lead(since) OVER (PARTITION BY vehicleId ORDER BY since) AS valid_to
FROM marked WHERE opens
