-- The book with families re-priced from the median of their cheapest dealt trim.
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
), paid AS (
  SELECT price, CASE WHEN regexp_full_match(year, '[0-9]+\.[0-9]+') THEN TRY_CAST(split_part(year, '.', 1) AS INTEGER) END AS year,
    CASE condition WHEN '优秀' THEN 1.04::DOUBLE WHEN '较好' THEN 1.0::DOUBLE WHEN '一般' THEN 0.95::DOUBLE END AS coef, matched_detail_slug
  FROM (SELECT * FROM deals QUALIFY row_number() OVER (PARTITION BY id) = 1) WHERE price > 0 AND NOT isnan(price)
), keyed AS (
  SELECT detail_model_slug, detail_slug, online_year, greatest(0, 2019 - online_year) AS age
  FROM book WHERE detail_model_slug IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY detail_model_slug ORDER BY detail_slug) = 1
), d AS (
  SELECT row_number() OVER () AS rid, detail_slug, coef, price / (1.0::DOUBLE + 0.028::DOUBLE * (year - online_year)) AS s,
    CASE WHEN age <= 2 THEN 1.04::DOUBLE WHEN age <= 8 THEN 1.0::DOUBLE WHEN age <= 11 THEN 0.95::DOUBLE ELSE 0.89::DOUBLE END AS expected
  FROM paid JOIN keyed ON matched_detail_slug = detail_model_slug WHERE year IS NOT NULL AND coef IS NOT NULL
), steps AS (
  SELECT d.rid, min(i.range) AS i FROM d, range(0, 10000) i
  WHERE s > 0 AND (s + 0.03::DOUBLE * i.range) * (1.0::DOUBLE - greatest(0.101::DOUBLE, 0.34::DOUBLE * pow(s + 0.03::DOUBLE * i.range, -0.6::DOUBLE))) >= s
  GROUP BY d.rid
), evidence AS (
  SELECT detail_slug, median(floor((s + 0.03::DOUBLE * i) / coef * expected * 100 + 0.5 + 1e-6) / 100) AS price
  FROM d JOIN steps USING (rid) GROUP BY detail_slug
), anchors AS (
  SELECT c.brand_slug, c.model_slug, c.online_year, c.price_bn AS anchor_bn, e.price AS anchor
  FROM catalog c JOIN evidence e USING (detail_slug) WHERE c.price_bn IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.brand_slug, c.model_slug, c.online_year ORDER BY c.price_bn, c.detail_slug) = 1
), fresh AS (
  SELECT c.detail_slug, floor(((c.price_bn - anchor_bn) * k + anchor) * 100 + 0.5 + 1e-6) / 100 AS price
  FROM catalog c JOIN anchors USING (brand_slug, model_slug, online_year)
  JOIN slopes ON used_years = greatest(0, 2019 - c.online_year) WHERE c.price_bn IS NOT NULL AND k IS NOT NULL
)
SELECT b.* REPLACE (coalesce(fresh.price, b.median_price) AS median_price) FROM book b LEFT JOIN fresh USING (detail_slug)
