-- Requests naming a trim key per domain and day, after the cutoff.
SELECT domain, CAST(request_time AS DATE) AS add_date, count(model_detail_slug) AS n
FROM requests WHERE request_time > TIMESTAMP '2019-06-15 00:00:00'
GROUP BY domain, CAST(request_time AS DATE) ORDER BY domain, add_date
