-- One letter per column: Bigint, Int, Floating point, String, Time, Date, or Yes/no.
-- with: staged_records
SELECT *, coalesce(len(fields) = length(layout) AND list_bool_and([
  f = '' OR CASE layout[i]
    WHEN 'B' THEN integers[i] IS NOT NULL
    WHEN 'I' THEN try_cast(integers[i] AS INT) IS NOT NULL
    WHEN 'F' THEN doubles[i] IS NOT NULL
    WHEN 'T' THEN times[i] IS NOT NULL
    WHEN 'D' THEN strftime(try_cast(f AS DATE), '%Y-%m-%d') IS NOT DISTINCT FROM f
    WHEN 'Y' THEN lower(f) IN ('true', 'false')
    ELSE true END
  FOR f, i IN fields]), false) AS is_good
FROM staged_records
JOIN (VALUES ('date_dim', 'BTDIIISIY'), ('weather_dim', 'BBSSS'), ('location_dim', 'BSSFFBS'),
             ('weather_fact', 'BBBBBBFFFFBBBBB'), ('pollutants_fact', 'BBBBBFFFFFFFF')
     ) AS layouts (target_table, layout) USING (target_table)
