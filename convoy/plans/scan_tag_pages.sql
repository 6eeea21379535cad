-- Tag records of the landed tags pages.
WITH j AS (
  SELECT page_id, from_json(body, '{"data": [{"id": "VARCHAR", "name": "VARCHAR", "parentTagId": "VARCHAR"}]}') AS j
  FROM api_pages WHERE resource = 'tags' AND status = 200 AND body IS NOT NULL
), r AS (
  SELECT page_id, generate_subscripts(j.data, 1) - 1 AS record_no, UNNEST(j.data) AS r FROM j
)
SELECT page_id, CAST(record_no AS INTEGER) AS record_no, r.id AS tagId, r.name AS tagName, r.parentTagId AS parentTagId FROM r
