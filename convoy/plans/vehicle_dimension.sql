-- Each vehicle with the id, name and embedded parent of its first tag.
SELECT id AS vehicleId, name AS vehicleName, tags[1].id AS tagId, tags[1].name AS tagName,
       tags[1].parentTagId AS parentTagId
FROM fleet_vehicles
