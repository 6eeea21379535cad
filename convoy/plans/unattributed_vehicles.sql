-- Vehicles the report leaves out, with the first reason that applies.
WITH g AS (SELECT id FROM org_tags WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')),
v AS (SELECT id AS vehicleId, name AS vehicleName, tags, tags[1].id AS first_tag_id, tags[1].parentTagId AS p FROM fleet_vehicles),
r AS (
  SELECT vehicleId, vehicleName, first_tag_id,
         CASE WHEN tags IS NULL THEN 'no_tags'
              WHEN len(tags) = 0 THEN 'empty_tags'
              WHEN p IN (SELECT id FROM g) THEN NULL
              WHEN first_tag_id IN (SELECT id FROM g) THEN 'tagged_with_group'
              ELSE 'parent_not_group' END AS reason
  FROM v
)
SELECT * FROM r WHERE reason IS NOT NULL
