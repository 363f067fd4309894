-- with: checked_records
SELECT batch_id, is_good, len(fields) AS width, file_id,
       integers[1] AS pollutants_sk, integers[2] AS location_sk, integers[3] AS weather_sk, integers[4] AS date_sk,
       integers[5] AS pollution_main_aqi,
       doubles[6] AS pollution_components_co, doubles[7] AS pollution_components_no,
       doubles[8] AS pollution_components_no2, doubles[9] AS pollution_components_o3,
       doubles[10] AS pollution_components_so2, doubles[11] AS pollution_components_pm2_5,
       doubles[12] AS pollution_components_pm10, doubles[13] AS pollution_components_nh3
FROM checked_records WHERE target_table = 'pollutants_fact'
