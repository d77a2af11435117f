-- Hit within the price-tiered tolerance, and price band, per distinct prediction.
WITH p AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM predictions) WHERE rn = 1),
t AS (
  SELECT *, CASE WHEN price <= 0 THEN 0.0 WHEN price <= 5000 THEN 1000.0 WHEN price <= 20000 THEN 2000.0
    WHEN price <= 30000 THEN 3000.0 WHEN price <= 40000 THEN 4000.0 WHEN price <= 100000 THEN 5000.0
    WHEN price <= 150000 THEN 7500.0 WHEN price <= 200000 THEN 10000.0 WHEN price <= 300000 THEN 15000.0
    WHEN price <= 400000 THEN 20000.0 WHEN price <= 600000 THEN 30000.0 WHEN price <= 800000 THEN 40000.0
    WHEN price <= 1000000 THEN 50000.0 ELSE price * 0.05::DOUBLE END AS tolerance
  FROM p)
SELECT id, created_on, price, buy_price, tolerance,
  coalesce(buy_price IS NOT NULL AND buy_price >= price - tolerance AND buy_price <= price + tolerance, false) AS hit,
  CASE WHEN price < 0 THEN NULL WHEN price <= 50000 THEN '0-5万' WHEN price <= 100000 THEN '5-10万'
       WHEN price <= 200000 THEN '10-20万' WHEN price <= 300000 THEN '20-30万' WHEN price <= 500000 THEN '30-50万'
       ELSE '50万以上' END AS band
FROM t
