-- Ten channel prices per request with a positive value.
WITH r AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM requests) WHERE rn = 1
), t AS (
  SELECT request_id, city, model_detail_slug,
    CASE WHEN regexp_full_match(trim(mile), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(mile) AS DOUBLE) END AS mile,
    CASE WHEN regexp_full_match(trim(reg_month), '[+-]?[0-9]+') THEN TRY_CAST(trim(reg_month) AS BIGINT) END AS reg_month,
    CASE WHEN regexp_full_match(trim(deal_month), '[+-]?[0-9]+') THEN TRY_CAST(trim(deal_month) AS BIGINT) END AS deal_month,
    CASE WHEN regexp_full_match(trim(reg_year), '[+-]?[0-9]+') THEN TRY_CAST(trim(reg_year) AS BIGINT) END AS reg_year,
    CASE WHEN regexp_full_match(trim(deal_year), '[+-]?[0-9]+') THEN TRY_CAST(trim(deal_year) AS BIGINT) END AS deal_year
  FROM r
), v AS (
  SELECT *,
    CASE WHEN mile IS NULL THEN 'mile' WHEN mile < 0 THEN 'mile'
         WHEN reg_month IS NULL OR reg_month NOT BETWEEN 1 AND 12 THEN 'reg_month'
         WHEN deal_month IS NULL OR deal_month NOT BETWEEN 1 AND 12 THEN 'deal_month'
         WHEN reg_year IS NULL THEN 'reg_year' WHEN deal_year IS NULL THEN 'deal_year'
         WHEN deal_year - reg_year > 20 THEN 'deal_year - reg_year'
         WHEN deal_year * 12 + deal_month < reg_year * 12 + reg_month THEN 'deal_date' END AS error_field,
    CASE WHEN mile IS NULL THEN 'type' WHEN mile < 0 THEN 'value'
         WHEN reg_month IS NULL OR reg_month NOT BETWEEN 1 AND 12 THEN 'type'
         WHEN deal_month IS NULL OR deal_month NOT BETWEEN 1 AND 12 THEN 'type'
         WHEN reg_year IS NULL THEN 'type' WHEN deal_year IS NULL THEN 'type'
         WHEN deal_year - reg_year > 20 THEN 'value'
         WHEN deal_year * 12 + deal_month < reg_year * 12 + reg_month THEN 'type' END AS error_code
  FROM t
), bkk AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY detail_model_slug ORDER BY detail_slug) AS rn
                 FROM book WHERE detail_model_slug IS NOT NULL) WHERE rn = 1
), cf AS (
  SELECT city, k, b FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY update_time DESC, id) AS rn FROM city_factors) WHERE rn = 1 AND k IS NOT NULL AND b IS NOT NULL
), j AS (
  SELECT v.*, bkk.median_price, bkk.online_year, bkk.control, cf.k, cf.b,
         CAST(trunc(bkk.median_price * 10000.0::DOUBLE) AS BIGINT) AS m
  FROM v JOIN bkk ON v.model_detail_slug = bkk.detail_model_slug JOIN cf ON trim(v.city) = cf.city
  WHERE v.error_field IS NULL AND bkk.median_price IS NOT NULL
), valued AS (
  SELECT request_id, m AS median_yuan,
    m + (k * m + b * 1.0::DOUBLE)
      + (CASE WHEN control = '自动' THEN 0.055::DOUBLE ELSE 0.08::DOUBLE END)
        * (CASE WHEN online_year >= 2019 THEN 0 ELSE reg_year - online_year END) * m
      + (-0.1931::DOUBLE * mile / greatest(6, 12 * (deal_year - reg_year) + deal_month - reg_month) + 0.0263::DOUBLE) * m AS value,
    CAST(deal_year - reg_year AS INTEGER) AS used_years
  FROM j
), mg AS (
  SELECT *, greatest(0.101::DOUBLE, 0.34::DOUBLE * pow(value / 10000.0::DOUBLE, -0.6::DOUBLE)) AS margin FROM valued WHERE value > 0
), ch AS (
  SELECT request_id, used_years, margin, x.intent,
    value / 0.95::DOUBLE * CASE x.intent
      WHEN 'sell' THEN 0.95::DOUBLE * (1.0::DOUBLE - margin) WHEN 'buy' THEN 0.95::DOUBLE WHEN 'release' THEN 1.0::DOUBLE
      WHEN 'private' THEN 0.95::DOUBLE - 0.027::DOUBLE WHEN 'lowest' THEN 0.95::DOUBLE * (1.0::DOUBLE - margin) - 0.02::DOUBLE
      WHEN 'cpo' THEN 0.96::DOUBLE WHEN 'replace' THEN 0.83::DOUBLE WHEN 'auction' THEN 0.87::DOUBLE
      WHEN 'avg-buy' THEN 0.944::DOUBLE WHEN 'avg-sell' THEN 0.86::DOUBLE END AS price
  FROM mg CROSS JOIN (VALUES ('sell'), ('buy'), ('release'), ('private'), ('lowest'), ('cpo'), ('replace'),
                             ('auction'), ('avg-buy'), ('avg-sell')) AS x(intent)
)
SELECT request_id, intent, margin, price FROM ch
