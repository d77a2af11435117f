-- Valued deals joined to their book trim as extra wholesale evidence.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM deals) WHERE rn = 1
), p AS (
  SELECT id, origin_brand_name || ' ' || origin_model_name || ' ' || origin_detail_name AS title,
    CASE WHEN regexp_full_match(year, '[0-9]+\.[0-9]+') THEN TRY_CAST(split_part(year, '.', 1) AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(year, '[0-9]+\.[0-9]+') THEN TRY_CAST(split_part(year, '.', 2) AS INTEGER) END AS month,
    CASE condition WHEN '优秀' THEN 'excellent' WHEN '较好' THEN 'good' WHEN '一般' THEN 'fair' END AS condition,
    price, matched_detail_slug, eval_price, mile, city
  FROM d
), bkk AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY detail_model_slug ORDER BY detail_slug) AS rn
                 FROM book WHERE detail_model_slug IS NOT NULL) WHERE rn = 1
), cf AS (
  SELECT city, k, b FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY update_time DESC, id) AS rn FROM city_factors) WHERE rn = 1 AND k IS NOT NULL AND b IS NOT NULL
), j AS (
  SELECT p.*, bkk.median_price, bkk.online_year, bkk.control, bkk.detail_slug AS trim_id, cf.k, cf.b, cf.city AS cf_city,
    CAST(trunc(bkk.median_price * 10000.0::DOUBLE) AS BIGINT) AS m
  FROM p LEFT JOIN bkk ON p.matched_detail_slug = bkk.detail_model_slug LEFT JOIN cf ON trim(p.city) = cf.city
), v AS (
  SELECT *,
    m + (k * m + b * 1.0::DOUBLE)
      + (CASE WHEN control = '自动' THEN 0.055::DOUBLE ELSE 0.08::DOUBLE END)
        * (CASE WHEN online_year >= 2019 THEN 0 ELSE year - online_year END) * m
      + (-0.1931::DOUBLE * mile / greatest(6, 12 * (2019 - year) + 7 - month) + 0.0263::DOUBLE) * m AS value,
    2019 - year AS age
  FROM j
), ok AS (
  SELECT *, (year IS NOT NULL AND month IS NOT NULL AND mile IS NOT NULL AND condition IS NOT NULL
     AND trim_id IS NOT NULL AND median_price IS NOT NULL AND cf_city IS NOT NULL
     AND mile >= 0 AND month BETWEEN 1 AND 12 AND 2019 - year <= 20 AND 2019 * 12 + 7 >= year * 12 + month
     AND value > 0) AS valued,
    greatest(0.101::DOUBLE, 0.34::DOUBLE * pow(value / 10000.0::DOUBLE, -0.6::DOUBLE)) AS margin,
    CASE WHEN 2019 - year <= 2 THEN 'excellent' WHEN 2019 - year <= 8 THEN 'good' WHEN 2019 - year <= 11 THEN 'fair' ELSE 'bad' END AS dflt
  FROM v
), mult AS (
  SELECT *, CASE dflt
      WHEN 'excellent' THEN CASE condition WHEN 'excellent' THEN 1.0::DOUBLE WHEN 'good' THEN 0.961::DOUBLE WHEN 'fair' THEN 0.913::DOUBLE ELSE 0.855::DOUBLE END
      WHEN 'good' THEN CASE condition WHEN 'excellent' THEN 1.04::DOUBLE WHEN 'good' THEN 1.0::DOUBLE WHEN 'fair' THEN 0.95::DOUBLE ELSE 0.89::DOUBLE END
      WHEN 'fair' THEN CASE condition WHEN 'excellent' THEN 1.094::DOUBLE WHEN 'good' THEN 1.052::DOUBLE WHEN 'fair' THEN 1.0::DOUBLE ELSE 0.936::DOUBLE END
      ELSE CASE condition WHEN 'excellent' THEN 1.168::DOUBLE WHEN 'good' THEN 1.123::DOUBLE WHEN 'fair' THEN 1.067::DOUBLE ELSE 1.0::DOUBLE END END AS mu
  FROM ok
), bt AS (
  SELECT id, title, year, month, condition, price, matched_detail_slug, eval_price,
    CASE WHEN valued THEN floor(CAST(CAST(trunc(value / 0.95::DOUBLE * (0.95::DOUBLE * (1.0::DOUBLE - margin)) * mu) AS BIGINT) AS DOUBLE) / 10000 * 100 + 0.5 + 1e-6) / 100 END AS new_sell_price,
    CASE WHEN valued THEN floor(CAST(CAST(trunc(value / 0.95::DOUBLE * 0.95::DOUBLE * mu) AS BIGINT) AS DOUBLE) / 10000 * 100 + 0.5 + 1e-6) / 100 END AS new_buy_price
  FROM mult
)
SELECT bt.id, bkk.brand_slug, bkk.model_slug, bkk.detail_slug, bkk.online_year, bkk.price_bn, bkk.control,
  bt.year, bt.month, bt.price, 'sell' AS type
FROM bt JOIN bkk ON bt.matched_detail_slug = bkk.detail_model_slug WHERE bkk.control IS NOT NULL
