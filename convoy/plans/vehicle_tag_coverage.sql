-- Per group, vehicles by the first-tag rule against vehicles linked through any tag.
WITH g AS (SELECT id AS parentTagId, name AS parentTagName FROM org_tags WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')),
links AS (SELECT id AS vehicleId, UNNEST(tags) AS t FROM fleet_vehicles)
SELECT g.parentTagId, g.parentTagName,
  CAST((SELECT COUNT(*) FROM fleet_vehicles v WHERE v.tags[1].parentTagId = g.parentTagId) AS BIGINT) AS first_tag_vehicles,
  CAST((SELECT COUNT(DISTINCT vehicleId) FROM links l WHERE l.t.id = g.parentTagId OR l.t.parentTagId = g.parentTagId) AS BIGINT) AS any_tag_vehicles
FROM g
