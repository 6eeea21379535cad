-- One row per trip (vehicle and start text): the first landing, ties by the other columns.
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY vehicleId, startMs ORDER BY landedAt ASC,
           endMs ASC NULLS LAST, driverId ASC NULLS LAST, distanceMeters ASC NULLS LAST,
           startAddress ASC NULLS LAST, endAddress ASC NULLS LAST) AS rn
  FROM vehicle_trips WHERE startMs IS NOT NULL
)
SELECT vehicleId, startMs, endMs, driverId, distanceMeters, startAddress, endAddress, landedAt
FROM k WHERE rn = 1
