-- with: staged_lines, staged_records
SELECT file_id,
       integers[list_position(names, 'weather_fact_sk')] AS weather_fact_sk,
       integers[list_position(names, 'weather_sk')] AS weather_sk,
       integers[list_position(names, 'location_sk')] AS location_sk,
       integers[list_position(names, 'date_sk')] AS date_sk,
       integers[list_position(names, 'sunrise_date_sk')] AS sunrise_date_sk,
       integers[list_position(names, 'sunset_date_sk')] AS sunset_date_sk,
       doubles[list_position(names, 'main_temp')] AS main_temp,
       doubles[list_position(names, 'main_feels_like')] AS main_feels_like,
       doubles[list_position(names, 'main_temp_min')] AS main_temp_min,
       doubles[list_position(names, 'main_temp_max')] AS main_temp_max,
       integers[list_position(names, 'main_pressure')] AS main_pressure,
       integers[list_position(names, 'main_humidity')] AS main_humidity,
       integers[list_position(names, 'main_sea_level')] AS main_sea_level,
       integers[list_position(names, 'main_grnd_level')] AS main_grnd_level,
       integers[list_position(names, 'visibility')] AS visibility,
       doubles[list_position(names, 'main_dew_point')] AS main_dew_point
FROM staged_records JOIN (SELECT file_id, fields AS names FROM staged_lines WHERE line_no = 0) USING (file_id)
WHERE target_table = 'weather_fact' AND len(fields) = len(names)
