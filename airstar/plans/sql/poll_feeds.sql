-- with: last_responses
SELECT run_at, lat, lon, w.http_status AS weather_status, w.body AS weather_body,
       p.http_status AS pollution_status, p.body AS pollution_body, coalesce(w.responses, p.responses) AS responses,
       coalesce(w.http_status = 200 AND p.http_status = 200, false) AS complete
FROM (FROM last_responses WHERE feed = 'weather') w
FULL JOIN (FROM last_responses WHERE feed = 'pollution') p USING (run_at, lat, lon)
