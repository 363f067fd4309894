-- with: feed_entries
SELECT feed, ingested_at::DATE AS ingest_date, count(*) AS entries, count(*) FILTER (delay > 3600) AS late_entries,
       count(*) FILTER (dt < newest) AS out_of_order, avg(delay) AS mean_delay, max(delay) AS max_delay
FROM (
  SELECT *, date_diff('second', dt, date_trunc('second', ingested_at)) AS delay,
         max(dt) OVER (PARTITION BY feed, city ORDER BY entry_id) AS newest
  FROM feed_entries WHERE dt IS NOT NULL
)
GROUP BY ALL
