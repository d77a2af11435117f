-- Each retail listing's latest crawl with its value as a car sold in July 2019, in yuan.
WITH l AS (
  SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY create_time DESC) = 1
), bk AS (
  SELECT detail_slug, median_price, online_year, control FROM book WHERE price_bn IS NOT NULL AND median_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY detail_slug ORDER BY detail_model_slug NULLS LAST) = 1
), cf AS (
  SELECT city AS factor_city, k, b FROM (
    SELECT * FROM city_factors QUALIFY row_number() OVER (PARTITION BY city ORDER BY update_time DESC, id) = 1)
  WHERE k IS NOT NULL AND b IS NOT NULL
), j AS (
  SELECT l.*, CAST(trunc(bk.median_price * 10000.0::DOUBLE) AS BIGINT) AS m, bk.online_year AS oy, bk.control AS box, cf.k, cf.b,
    l.mile >= 0 AND NOT isnan(l.mile) AND l.month BETWEEN 1 AND 12 AND 2019 - l.year <= 20
      AND l.year * 12 + l.month <= 2019 * 12 + 7 AS ok
  FROM l LEFT JOIN bk USING (detail_slug) LEFT JOIN cf ON trim(l.city) = cf.factor_city
  WHERE l.type = 'personal'
), v AS (
  SELECT *, CASE WHEN ok THEN m + (k * m + b)
      + (CASE WHEN box = '自动' THEN 0.055::DOUBLE ELSE 0.08::DOUBLE END) * (CASE WHEN oy >= 2019 THEN 0 ELSE year - oy END) * m
      + (-0.1931::DOUBLE * mile / greatest(6, 12 * (2019 - year) + 7 - month) + 0.0263::DOUBLE) * m END AS value
  FROM j
), p AS (
  SELECT id, brand_slug, model_slug, detail_slug, CASE WHEN NOT isnan(price) THEN round(price * 10000) END AS price,
    CASE WHEN value > 0 THEN trunc(value / 0.95::DOUBLE * 0.95::DOUBLE) END AS buy_price, create_time AS created_on
  FROM v
), t AS (
  SELECT *, CASE WHEN price <= 0 THEN 0 WHEN price <= 5000 THEN 1000 WHEN price <= 20000 THEN 2000 WHEN price <= 30000 THEN 3000
    WHEN price <= 40000 THEN 4000 WHEN price <= 100000 THEN 5000 WHEN price <= 150000 THEN 7500 WHEN price <= 200000 THEN 10000
    WHEN price <= 300000 THEN 15000 WHEN price <= 400000 THEN 20000 WHEN price <= 600000 THEN 30000
    WHEN price <= 800000 THEN 40000 WHEN price <= 1000000 THEN 50000 ELSE price * 0.05::DOUBLE END AS tol
  FROM p
)
SELECT id, brand_slug, model_slug, detail_slug, price, buy_price, created_on,
  CASE WHEN price IS NOT NULL THEN coalesce(abs(buy_price - price) <= tol, false) END AS hit,
  CASE WHEN price < 0 OR price IS NULL THEN NULL WHEN price <= 50000 THEN '0-5万' WHEN price <= 100000 THEN '5-10万'
    WHEN price <= 200000 THEN '10-20万' WHEN price <= 300000 THEN '20-30万' WHEN price <= 500000 THEN '30-50万'
    ELSE '50万以上' END AS band
FROM t
