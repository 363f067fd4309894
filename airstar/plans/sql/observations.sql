-- with: weather_entries
SELECT entry_id, city, ingested_at, log_order,
       payload.coord.lon AS coord_lon, payload.coord.lat AS coord_lat,
       payload.weather[1].id AS weather_id, payload.weather[1].main AS weather_main,
       payload.weather[1].description AS weather_description, payload.weather[1].icon AS weather_icon,
       payload.base AS base,
       payload.main.temp AS main_temp, payload.main.feels_like AS main_feels_like,
       payload.main.temp_min AS main_temp_min, payload.main.temp_max AS main_temp_max,
       payload.main.pressure AS main_pressure, payload.main.humidity AS main_humidity,
       payload.main.sea_level AS main_sea_level, payload.main.grnd_level AS main_grnd_level,
       payload.visibility AS visibility,
       epoch_ms(payload.dt * 1000) AS dt,
       payload.sys.country AS sys_country,
       epoch_ms(payload.sys.sunrise * 1000) AS sys_sunrise, epoch_ms(payload.sys.sunset * 1000) AS sys_sunset,
       payload.timezone AS timezone
FROM weather_entries
