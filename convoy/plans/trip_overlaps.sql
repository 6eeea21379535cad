-- Per vehicle, trips meeting another trip and the peak number at once (brute force).
WITH i AS (
  SELECT DISTINCT vehicleId, TRY_CAST(regexp_extract(startMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS s,
         TRY_CAST(regexp_extract(endMs, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS e
  FROM vehicle_trips
), v AS (SELECT * FROM i WHERE s IS NOT NULL AND e >= s)
, o AS (
  SELECT a.vehicleId, a.s, a.e,
         EXISTS (SELECT 1 FROM v b WHERE b.vehicleId = a.vehicleId AND (b.s <> a.s OR b.e <> a.e)
                 AND b.s <= a.e AND b.e >= a.s) AS ov,
         (SELECT COUNT(*) FROM v b WHERE b.vehicleId = a.vehicleId AND b.s <= a.s AND b.e >= a.s) AS conc
  FROM v a
)
SELECT vehicleId, CAST(COUNT(*) AS BIGINT) AS trips, CAST(SUM(CASE WHEN ov THEN 1 ELSE 0 END) AS BIGINT) AS overlapping,
       CAST(MAX(conc) AS BIGINT) AS max_concurrent
FROM o GROUP BY vehicleId
