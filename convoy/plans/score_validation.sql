-- Suspicious weekly score rows, counted per tag, week and reason.
WITH s AS (
  SELECT *, COUNT(*) OVER (PARTITION BY tagId, startTime) AS n,
         tagId IN (SELECT id FROM org_tags) AS known,
         list_filter(list_transform(COALESCE(behaviors, []), lambda b: b.behaviorType), lambda x: x IS NOT NULL) AS types
  FROM safety_scores
), r AS (
  SELECT tagId, startTime, 'null_score' AS reason FROM s WHERE tagScore IS NULL
  UNION ALL SELECT tagId, startTime, 'score_range' FROM s WHERE tagScore < 0 OR tagScore > 100 OR isnan(tagScore)
  UNION ALL SELECT tagId, startTime, 'negative_measure' FROM s WHERE driveTimeMilliseconds < 0 OR driveDistanceMeters < 0
  UNION ALL SELECT tagId, startTime, 'null_event_field' FROM s
    WHERE len(list_filter(COALESCE(behaviors, []), lambda b: b.behaviorType IS NULL OR b.count IS NULL)) > 0
       OR len(list_filter(COALESCE(speeding, []), lambda x: x.speedingType IS NULL OR x.durationMilliseconds IS NULL)) > 0
  UNION ALL SELECT tagId, startTime, 'repeated_type' FROM s WHERE len(types) > len(list_distinct(types))
  UNION ALL SELECT tagId, startTime, 'unknown_tag' FROM s WHERE NOT known
  UNION ALL SELECT tagId, startTime, 'repeated_request' FROM s WHERE n > 1
)
SELECT tagId, startTime, reason, CAST(COUNT(*) AS BIGINT) AS score_rows FROM r GROUP BY ALL
