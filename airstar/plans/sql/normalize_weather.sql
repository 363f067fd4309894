-- with: observations
SELECT * EXCLUDE (ingested_at, log_order) FROM observations
