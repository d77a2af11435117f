-- Errors of deals by month, each valued with a book and region lines from listings crawled before that month.
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', deal_date) AS DATE) AS mo, CAST(year(deal_date) AS INTEGER) AS y,
                       CAST(month(deal_date) AS INTEGER) AS mm FROM deals),
valid AS (
  SELECT mo, y, l.*, g.province
  FROM months JOIN listings l ON l.create_time < mo AND l.year <= y
  JOIN (SELECT DISTINCT city, province FROM geo) g ON l.city = g.city
  WHERE l.price IS NOT NULL AND NOT isnan(l.price) AND l.price > 0
    AND l.price_bn IS NOT NULL AND NOT isnan(l.price_bn) AND l.price_bn > 0 AND l.month BETWEEN 1 AND 12
), stats AS (
  SELECT mo, detail_slug, count(detail_name) AS named, avg(price) AS m, stddev_samp(price) AS s FROM valid GROUP BY ALL
), sy AS (
  SELECT v.* FROM valid v JOIN stats USING (mo, detail_slug)
  WHERE stats.named >= 5 AND v.year = v.online_year
    AND (CASE WHEN stats.s IS NULL OR stats.s = 0 THEN 0 ELSE abs(v.price - stats.m) / stats.s END) <= 1.5
), med AS (
  SELECT mo, y, detail_slug, max(brand_slug) AS brand_slug, max(model_slug) AS model_slug, max(online_year) AS online_year,
         max(price_bn) AS price_bn, greatest(0, y - max(online_year)) AS used_years, median(price) AS m
  FROM sy GROUP BY mo, y, detail_slug
), ranked AS (
  SELECT *, row_number() OVER w AS rn, first_value(price_bn) OVER w AS bn0, first_value(m) OVER w AS m0
  FROM med WINDOW w AS (PARTITION BY mo, model_slug, used_years ORDER BY price_bn, detail_slug)
), slopes AS (
  SELECT mo, used_years, CASE WHEN sum((price_bn - bn0) * (price_bn - bn0)) = 0 THEN NULL
         ELSE sum((price_bn - bn0) * (m - m0)) / sum((price_bn - bn0) * (price_bn - bn0)) END AS k
  FROM ranked WHERE rn > 1 AND price_bn - bn0 <= 100 AND m - m0 > 0 GROUP BY mo, used_years HAVING count(*) >= 2
), anchors AS (
  SELECT mo, y, brand_slug, model_slug, online_year, price_bn AS abn, m AS ap FROM (
    SELECT c.*, med.mo, med.y, med.m,
      row_number() OVER (PARTITION BY mo, c.brand_slug, c.model_slug, c.online_year ORDER BY c.price_bn, c.detail_slug) AS rn
    FROM catalog c JOIN med USING (detail_slug) WHERE c.price_bn IS NOT NULL) WHERE rn = 1
), keys AS (
  SELECT DISTINCT catalog_detail_id AS detail_slug, detail_model_slug FROM trims
  WHERE export_date = (SELECT max(export_date) FROM trims) AND catalog_detail_id IS NOT NULL
), bkk AS (
  SELECT * FROM (
    SELECT a.mo, keys.detail_model_slug, c.detail_slug, c.online_year, c.control,
      floor(((c.price_bn - a.abn) * s.k + a.ap) * 100 + 0.5 + 1e-6) / 100 AS median_price,
      row_number() OVER (PARTITION BY a.mo, keys.detail_model_slug ORDER BY c.detail_slug) AS rn
    FROM catalog c JOIN anchors a USING (brand_slug, model_slug, online_year) JOIN keys USING (detail_slug)
    LEFT JOIN slopes s ON s.mo = a.mo AND s.used_years = greatest(0, a.y - c.online_year)
    WHERE c.price_bn IS NOT NULL) WHERE rn = 1
), base AS (
  SELECT mo, detail_slug, m FROM (
    SELECT *, row_number() OVER (PARTITION BY mo, brand_slug, model_slug, online_year ORDER BY price_bn, detail_slug) AS rn FROM med)
  WHERE rn = 1
), fits AS (
  SELECT mo, province, count(*) AS n, regr_slope(sy.price - base.m, sy.price) AS k, regr_intercept(sy.price - base.m, sy.price) AS b
  FROM sy JOIN base USING (mo, detail_slug) WHERE sy.price < 100 GROUP BY mo, province
), cf AS (
  SELECT months.mo, g.city,
    CASE WHEN n >= 2 AND NOT isnan(k) AND NOT isnan(b) THEN k ELSE 0.0 END AS k,
    CASE WHEN n >= 2 AND NOT isnan(k) AND NOT isnan(b) THEN b ELSE 0.0 END AS b
  FROM months CROSS JOIN (SELECT DISTINCT city, province FROM geo) g LEFT JOIN fits ON fits.mo = months.mo AND fits.province = g.province
), d AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM deals) WHERE rn = 1
), p AS (
  SELECT months.*, id,
    CASE WHEN regexp_full_match(year, '[0-9]+\.[0-9]+') THEN TRY_CAST(split_part(year, '.', 1) AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(year, '[0-9]+\.[0-9]+') THEN TRY_CAST(split_part(year, '.', 2) AS INTEGER) END AS month,
    CASE condition WHEN '优秀' THEN 'excellent' WHEN '较好' THEN 'good' WHEN '一般' THEN 'fair' END AS condition,
    price, matched_detail_slug, eval_price, mile, city
  FROM d JOIN months ON months.mo = date_trunc('month', deal_date)
), j AS (
  SELECT p.*, bkk.median_price, bkk.online_year, bkk.control, bkk.detail_slug AS trim_id, cf.k, cf.b, cf.city AS cf_city,
    CAST(trunc(bkk.median_price * 10000.0::DOUBLE) AS BIGINT) AS m
  FROM p LEFT JOIN bkk ON p.matched_detail_slug = bkk.detail_model_slug AND bkk.mo = p.mo
  LEFT JOIN cf ON trim(p.city) = cf.city AND cf.mo = p.mo
), v AS (
  SELECT *,
    m + (k * m + b * 1.0::DOUBLE)
      + (CASE WHEN control = '自动' THEN 0.055::DOUBLE ELSE 0.08::DOUBLE END)
        * (CASE WHEN online_year >= y THEN 0 ELSE year - online_year END) * m
      + (-0.1931::DOUBLE * mile / greatest(6, 12 * (y - year) + mm - month) + 0.0263::DOUBLE) * m AS value,
    y - year AS age
  FROM j
), ok AS (
  SELECT *, (year IS NOT NULL AND month IS NOT NULL AND mile IS NOT NULL AND condition IS NOT NULL
     AND trim_id IS NOT NULL AND median_price IS NOT NULL AND cf_city IS NOT NULL
     AND mile >= 0 AND month BETWEEN 1 AND 12 AND y - year <= 20 AND y * 12 + mm >= year * 12 + month
     AND value > 0) AS valued,
    greatest(0.101::DOUBLE, 0.34::DOUBLE * pow(value / 10000.0::DOUBLE, -0.6::DOUBLE)) AS margin,
    CASE WHEN y - year <= 2 THEN 'excellent' WHEN y - year <= 8 THEN 'good' WHEN y - year <= 11 THEN 'fair' ELSE 'bad' END AS dflt
  FROM v
), mult AS (
  SELECT *, CASE dflt
      WHEN 'excellent' THEN CASE condition WHEN 'excellent' THEN 1.0::DOUBLE WHEN 'good' THEN 0.961::DOUBLE WHEN 'fair' THEN 0.913::DOUBLE ELSE 0.855::DOUBLE END
      WHEN 'good' THEN CASE condition WHEN 'excellent' THEN 1.04::DOUBLE WHEN 'good' THEN 1.0::DOUBLE WHEN 'fair' THEN 0.95::DOUBLE ELSE 0.89::DOUBLE END
      WHEN 'fair' THEN CASE condition WHEN 'excellent' THEN 1.094::DOUBLE WHEN 'good' THEN 1.052::DOUBLE WHEN 'fair' THEN 1.0::DOUBLE ELSE 0.936::DOUBLE END
      ELSE CASE condition WHEN 'excellent' THEN 1.168::DOUBLE WHEN 'good' THEN 1.123::DOUBLE WHEN 'fair' THEN 1.067::DOUBLE ELSE 1.0::DOUBLE END END AS mu
  FROM ok
), bt AS (
  SELECT mo, price, eval_price,
    CASE WHEN valued THEN floor(CAST(CAST(trunc(value / 0.95::DOUBLE * (0.95::DOUBLE * (1.0::DOUBLE - margin)) * mu) AS BIGINT) AS DOUBLE) / 10000 * 100 + 0.5 + 1e-6) / 100 END AS new_sell_price,
    CASE WHEN valued THEN floor(CAST(CAST(trunc(value / 0.95::DOUBLE * 0.95::DOUBLE * mu) AS BIGINT) AS DOUBLE) / 10000 * 100 + 0.5 + 1e-6) / 100 END AS new_buy_price
  FROM mult
)
SELECT mo AS month, count(*) AS n_deals,
  count(*) FILTER (WHERE new_sell_price IS NOT NULL AND price > 0) AS n,
  count(*) FILTER (WHERE new_sell_price IS NOT NULL AND price > 0 AND abs(new_sell_price - price) / price <= 0.05) AS n_within_5,
  count(*) FILTER (WHERE new_sell_price IS NOT NULL AND price > 0 AND abs(new_sell_price - price) / price > 0.30) AS n_over_30,
  sqrt(avg(pow(ln(new_sell_price) - ln(price), 2)) FILTER (WHERE new_sell_price > 0 AND price > 0)) AS log_error_new,
  sqrt(avg(pow(ln(eval_price) - ln(price), 2)) FILTER (WHERE eval_price > 0 AND price > 0)) AS log_error_old,
  count(*) FILTER (WHERE new_sell_price > 0 AND price > 0) AS n_log_new,
  count(*) FILTER (WHERE eval_price > 0 AND price > 0) AS n_log_old
FROM bt GROUP BY mo
