-- with: pollution_entries
SELECT entry_id, city, ingested_at, log_order,
       epoch_ms(payload.list[1].dt * 1000) AS dt, payload.list[1].main.aqi AS aqi, unnest(payload.list[1].components)
FROM pollution_entries
