WITH answers AS (
  SELECT 'geocode' AS endpoint, received_at, http_status, try(json_type(body)) = 'ARRAY' AS fits FROM geocode_responses
  UNION ALL SELECT feed, received_at, http_status, try(json_type(body)) = 'OBJECT' FROM feed_responses
)
SELECT endpoint, date_trunc('hour', received_at) AS date_time, count(*) AS requests,
       count(*) FILTER (http_status = 200 AND fits) AS answered,
       count(*) FILTER (http_status = 200 AND fits IS NOT TRUE) AS unreadable,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status NOT IN (200, 429)) AS refused,
       count(*) - count(http_status) AS timed_out
FROM answers GROUP BY ALL
