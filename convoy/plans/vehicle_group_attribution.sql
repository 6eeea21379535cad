-- Vehicles whose first tag's parent is an allow-listed group.
WITH groups AS (SELECT DISTINCT id AS parentTagId, name AS parentTagName FROM org_tags WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')),
v AS (SELECT id AS vehicleId, name AS vehicleName, tags[1].id AS tagId, tags[1].name AS tagName,
             tags[1].parentTagId AS parentTagId FROM fleet_vehicles)
SELECT v.vehicleId, v.vehicleName, v.tagId, v.tagName, v.parentTagId,
       COALESCE(g.parentTagName, 'Sin Parent Tag') AS parentTagName
FROM v LEFT JOIN groups g ON v.parentTagId = g.parentTagId
WHERE COALESCE(g.parentTagName, 'Sin Parent Tag') IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')
