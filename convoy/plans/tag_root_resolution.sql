-- Every tag walked up to its root by recursion, with depth and path, or why not.
WITH RECURSIVE w(tagId, cur, path, stop) AS (
  SELECT id, parentTagId, [id], CASE WHEN parentTagId IS NULL THEN 'ok' END FROM org_tags
  UNION ALL
  SELECT w.tagId, t.parentTagId, list_append(w.path, w.cur),
         CASE WHEN t.id IS NULL THEN 'missing_parent'
              WHEN list_contains(w.path, w.cur) THEN 'cycle'
              WHEN t.parentTagId IS NULL THEN 'ok' END
  FROM w LEFT JOIN org_tags t ON t.id = w.cur
  WHERE w.stop IS NULL
), f AS (
  SELECT * FROM w WHERE stop IS NOT NULL
)
SELECT f.tagId,
       CASE WHEN stop = 'ok' THEN path[len(path)] END AS root_id,
       CASE WHEN stop = 'ok' THEN r.name END AS root_name,
       CASE WHEN stop = 'ok' THEN CAST(len(path) - 1 AS INTEGER) END AS depth,
       CASE WHEN stop = 'ok' THEN list_reverse(path) END AS path,
       stop AS status
FROM f LEFT JOIN org_tags r ON r.id = f.path[len(f.path)]
