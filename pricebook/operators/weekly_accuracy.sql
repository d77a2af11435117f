-- Hit rate and count in 7-day bins from the first prediction date, empty bins included.
WITH p AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM predictions) WHERE rn = 1),
t AS (
  SELECT *, CASE WHEN price <= 0 THEN 0.0 WHEN price <= 5000 THEN 1000.0 WHEN price <= 20000 THEN 2000.0
    WHEN price <= 30000 THEN 3000.0 WHEN price <= 40000 THEN 4000.0 WHEN price <= 100000 THEN 5000.0
    WHEN price <= 150000 THEN 7500.0 WHEN price <= 200000 THEN 10000.0 WHEN price <= 300000 THEN 15000.0
    WHEN price <= 400000 THEN 20000.0 WHEN price <= 600000 THEN 30000.0 WHEN price <= 800000 THEN 40000.0
    WHEN price <= 1000000 THEN 50000.0 ELSE price * 0.05::DOUBLE END AS tol
  FROM p WHERE created_on < TIMESTAMP '2019-07-01'),
s AS (
  SELECT CAST(created_on AS DATE) AS d,
    coalesce(buy_price IS NOT NULL AND buy_price >= price - tol AND buy_price <= price + tol, false) AS hit,
    CASE WHEN price < 0 THEN NULL WHEN price <= 50000 THEN '0-5万' WHEN price <= 100000 THEN '5-10万'
       WHEN price <= 200000 THEN '10-20万' WHEN price <= 300000 THEN '20-30万' WHEN price <= 500000 THEN '30-50万'
       ELSE '50万以上' END AS band
  FROM t),
st AS (SELECT min(d) AS start FROM s),
b AS (SELECT s.*, CAST(floor(datediff('day', st.start, s.d) / 7) AS INTEGER) AS bin FROM s, st),
grid AS (SELECT range AS bin FROM range(0, (SELECT max(bin) + 1 FROM b))),
bands AS (SELECT * FROM (VALUES ('0-5万'), ('5-10万'), ('10-20万'), ('20-30万'), ('30-50万'), ('50万以上')) AS x(band))
SELECT CAST(st.start + INTERVAL (7 * (grid.bin + 1)) DAY AS DATE) AS week_end,
  count(b.bin) AS n, count_if(coalesce(b.hit, false)) AS hits, CASE WHEN count(b.bin) = 0 THEN NULL ELSE count_if(coalesce(b.hit, false)) / count(b.bin) END AS hit_rate
FROM grid CROSS JOIN st LEFT JOIN b ON b.bin = grid.bin GROUP BY st.start, grid.bin
