-- Basic model features of cleaned listings with a mileage; label is the price.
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
), prov AS (SELECT province, min(province_id) AS province_id FROM geo GROUP BY province)
SELECT c.id, c.create_time, c.year, c.mile, prov.province_id, c.online_year, c.price_bn, c.price AS label
FROM clean c LEFT JOIN prov USING (province) WHERE c.mile IS NOT NULL
