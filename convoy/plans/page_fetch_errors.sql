-- Landed requests that failed or whose body is not valid JSON.
SELECT page_id, resource, request_key, period_start, attempts,
       CASE WHEN error IS NOT NULL OR status <> 200 THEN 'failed' ELSE 'unparsable' END AS reason
FROM api_pages
WHERE error IS NOT NULL OR status <> 200 OR body IS NULL OR NOT COALESCE(TRY(json_valid(body)), false)
