-- The tag table after merging the latest landed tags snapshot.
WITH j AS (
  SELECT page_id, fetched_at, from_json(body, '{"data": [{"id": "VARCHAR", "name": "VARCHAR", "parentTagId": "VARCHAR"}]}') AS j
  FROM api_pages WHERE resource = 'tags' AND status = 200 AND body IS NOT NULL
), r AS (
  SELECT page_id, fetched_at, generate_subscripts(j.data, 1) AS record_no, UNNEST(j.data) AS r FROM j
), w AS (
  SELECT r.id AS id, r.name AS name, r.parentTagId AS parentTagId,
         row_number() OVER (PARTITION BY r.id ORDER BY fetched_at DESC, page_id DESC, record_no DESC) AS rn
  FROM r
)
SELECT w.id, w.name, w.parentTagId, t.description FROM w LEFT JOIN org_tags t ON t.id = w.id WHERE rn = 1
UNION ALL
SELECT id, name, parentTagId, description FROM org_tags WHERE id NOT IN (SELECT id FROM w)
