-- Anchored model features: age, lag, list price and gap to the family's base trim; label is price over list price.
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
), bk AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY detail_slug ORDER BY detail_model_slug NULLS LAST) AS rn
    FROM book WHERE price_bn IS NOT NULL AND median_price IS NOT NULL) WHERE rn = 1
), base AS (
  SELECT brand_slug, model_slug, online_year, median_price AS low_config_price, price_bn AS base_bn FROM (
    SELECT *, row_number() OVER (PARTITION BY brand_slug, model_slug, online_year ORDER BY price_bn, detail_slug) AS rn FROM bk)
  WHERE rn = 1
)
SELECT c.id, c.create_time, c.detail_slug, CAST(2019 - c.online_year AS INTEGER) AS used_years,
  CAST(c.year - c.online_year AS INTEGER) AS warehouse_years, c.price_bn, b.low_config_price,
  c.price_bn - b.base_bn AS div_price_bn, c.price / c.price_bn AS label
FROM clean c JOIN base b USING (brand_slug, model_slug, online_year) WHERE c.price >= b.low_config_price
