-- with: feed_entries
SELECT *, date_diff('hour', gap_start, gap_end) AS missing_hours
FROM (
  SELECT feed, city, lag(covered) OVER (PARTITION BY feed, city ORDER BY covered) + INTERVAL 1 HOUR AS gap_start,
         covered AS gap_end
  FROM (SELECT DISTINCT feed, city, date_trunc('hour', dt) AS covered FROM feed_entries WHERE dt IS NOT NULL)
)
WHERE gap_start < gap_end
