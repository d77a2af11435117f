-- Flagship: quotes of every valid request priced with the book and region factors built from listings.
WITH valid AS (
  SELECT l.*, g.province
  FROM listings l
  JOIN (SELECT DISTINCT city, province FROM geo) g ON l.city = g.city
  WHERE l.price IS NOT NULL AND NOT isnan(l.price) AND l.price > 0
    AND l.price_bn IS NOT NULL AND NOT isnan(l.price_bn) AND l.price_bn > 0
    AND l.year <= 2019 AND l.month BETWEEN 1 AND 12
), stats AS (
  SELECT detail_slug, count(detail_name) AS named, avg(price) AS m, stddev_samp(price) AS s
  FROM valid GROUP BY detail_slug
), clean AS (
  SELECT v.* FROM valid v JOIN stats USING (detail_slug)
  WHERE stats.named >= 5
    AND (CASE WHEN stats.s IS NULL OR stats.s = 0 THEN 0 ELSE abs(v.price - stats.m) / stats.s END) <= 1.5
), sy AS (SELECT * FROM clean WHERE year = online_year),
med AS (
  SELECT detail_slug, max(model_slug) AS model_slug, max(price_bn) AS price_bn,
         CAST(greatest(0, 2019 - max(online_year)) AS INTEGER) AS used_years, median(price) AS m
  FROM sy WHERE price_bn IS NOT NULL GROUP BY detail_slug
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_slug, used_years ORDER BY price_bn, detail_slug) AS rn,
         first_value(price_bn) OVER (PARTITION BY model_slug, used_years ORDER BY price_bn, detail_slug) AS bn0,
         first_value(m) OVER (PARTITION BY model_slug, used_years ORDER BY price_bn, detail_slug) AS m0
  FROM med
), deltas AS (
  SELECT model_slug, used_years, detail_slug, price_bn - bn0 AS price_bn_div, m - m0 AS price_div
  FROM ranked WHERE rn > 1 AND price_bn - bn0 <= 100 AND m - m0 > 0
), slopes AS (
  SELECT used_years, CASE WHEN sum(price_bn_div * price_bn_div) = 0 THEN NULL
         ELSE sum(price_bn_div * price_div) / sum(price_bn_div * price_bn_div) END AS k, count(*) AS n
  FROM deltas GROUP BY used_years HAVING count(*) >= 2
), obs AS (
  SELECT detail_slug, median(price) AS m FROM clean WHERE year = online_year GROUP BY detail_slug
), anchors AS (
  SELECT brand_slug, model_slug, online_year, price_bn AS abn, m AS ap FROM (
    SELECT c.*, obs.m, row_number() OVER (PARTITION BY brand_slug, model_slug, online_year ORDER BY c.price_bn, c.detail_slug) AS rn
    FROM catalog c JOIN obs USING (detail_slug) WHERE c.price_bn IS NOT NULL) WHERE rn = 1
), built AS (
  SELECT c.detail_slug, c.model_slug, c.brand_slug, c.online_year, c.price_bn, c.control,
    CAST(greatest(0, 2019 - c.online_year) AS INTEGER) AS used_years,
    floor(((c.price_bn - a.abn) * s.k + a.ap) * 100 + 0.5 + 1e-6) / 100 AS median_price,
    DATE '2019-07-01' AS update_time
  FROM catalog c JOIN anchors a USING (brand_slug, model_slug, online_year)
  LEFT JOIN slopes s ON s.used_years = greatest(0, 2019 - c.online_year)
  WHERE c.price_bn IS NOT NULL
), keys AS (
  SELECT DISTINCT catalog_detail_id AS detail_slug, detail_model_slug FROM trims
  WHERE export_date = (SELECT max(export_date) FROM trims) AND catalog_detail_id IS NOT NULL
), keyed AS (SELECT built.*, keys.detail_model_slug FROM built JOIN keys USING (detail_slug)), sy2 AS (SELECT * FROM clean WHERE year = online_year),
rtrims AS (
  SELECT detail_slug, max(brand_slug) AS brand_slug, max(model_slug) AS model_slug, max(online_year) AS online_year,
         max(price_bn) AS price_bn
  FROM sy2 WHERE price_bn IS NOT NULL GROUP BY detail_slug
), rbase AS (
  SELECT detail_slug FROM (
    SELECT *, row_number() OVER (PARTITION BY brand_slug, model_slug, online_year ORDER BY price_bn, detail_slug) AS rn
    FROM rtrims) WHERE rn = 1
), rrows AS (SELECT * FROM sy2 WHERE detail_slug IN (SELECT detail_slug FROM rbase)),
rmed AS (SELECT detail_slug, median(price) AS m FROM rrows GROUP BY detail_slug),
rpts AS (SELECT r.province, r.price AS x, r.price - rmed.m AS y FROM rrows r JOIN rmed USING (detail_slug) WHERE r.price < 100),
rfits AS (SELECT province, count(*) AS n, regr_slope(y, x) AS k, regr_intercept(y, x) AS b FROM rpts GROUP BY province),
rok AS (
  SELECT province,
    CASE WHEN n >= 2 AND k IS NOT NULL AND NOT isnan(k) AND b IS NOT NULL AND NOT isnan(b) THEN k ELSE 0.0 END AS k,
    CASE WHEN n >= 2 AND k IS NOT NULL AND NOT isnan(k) AND b IS NOT NULL AND NOT isnan(b) THEN b ELSE 0.0 END AS b
  FROM rfits),
fitted_factors AS (
  SELECT 0 AS id, g.city, g.province, coalesce(rok.k, 0.0) AS k, coalesce(rok.b, 0.0) AS b, TIMESTAMP '2019-07-01' AS update_time
  FROM (SELECT DISTINCT city, province FROM geo) g LEFT JOIN rok USING (province)), r AS (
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
                 FROM keyed WHERE detail_model_slug IS NOT NULL) WHERE rn = 1
), cf AS (
  SELECT city, k, b FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY update_time DESC, id) AS rn FROM fitted_factors) WHERE rn = 1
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
), g AS (
  SELECT *, CASE WHEN used_years <= 2 THEN 'excellent' WHEN used_years <= 8 THEN 'good'
                 WHEN used_years <= 11 THEN 'fair' ELSE 'bad' END AS condition FROM ch
), qm AS (
  SELECT request_id, intent,
    CAST(trunc(price * CASE condition WHEN 'excellent' THEN 1.0::DOUBLE WHEN 'good' THEN 1.04::DOUBLE WHEN 'fair' THEN 1.094::DOUBLE ELSE 1.168::DOUBLE END) AS BIGINT) AS excellent,
    CAST(trunc(price * CASE condition WHEN 'excellent' THEN 0.961::DOUBLE WHEN 'good' THEN 1.0::DOUBLE WHEN 'fair' THEN 1.052::DOUBLE ELSE 1.123::DOUBLE END) AS BIGINT) AS good,
    CAST(trunc(price * CASE condition WHEN 'excellent' THEN 0.913::DOUBLE WHEN 'good' THEN 0.95::DOUBLE WHEN 'fair' THEN 1.0::DOUBLE ELSE 1.067::DOUBLE END) AS BIGINT) AS fair,
    CAST(trunc(price * CASE condition WHEN 'excellent' THEN 0.855::DOUBLE WHEN 'good' THEN 0.89::DOUBLE WHEN 'fair' THEN 0.936::DOUBLE ELSE 1.0::DOUBLE END) AS BIGINT) AS bad,
    condition
  FROM g
)
SELECT * FROM qm
