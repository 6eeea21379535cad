-- One row per trip (vehicle and start text) from its latest landing, with copies counted.
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY vehicleId, startMs ORDER BY landedAt DESC,
           endMs ASC NULLS LAST, driverId ASC NULLS LAST, distanceMeters ASC NULLS LAST,
           startAddress ASC NULLS LAST, endAddress ASC NULLS LAST) AS rn,
         MIN(landedAt) OVER (PARTITION BY vehicleId, startMs) AS first_landed_at,
         COUNT(*) OVER (PARTITION BY vehicleId, startMs) AS copies
  FROM vehicle_trips WHERE startMs IS NOT NULL
)
SELECT vehicleId, startMs, endMs, driverId, distanceMeters, startAddress, endAddress, landedAt,
       first_landed_at, CAST(copies AS BIGINT) AS copies
FROM k WHERE rn = 1
UNION ALL
SELECT vehicleId, startMs, endMs, driverId, distanceMeters, startAddress, endAddress, landedAt,
       landedAt, CAST(COUNT(*) AS BIGINT)
FROM vehicle_trips WHERE startMs IS NULL
GROUP BY ALL
