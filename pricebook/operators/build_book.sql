-- Observed book: each family anchored on its cheapest catalog trim with a same-year median.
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
)
SELECT c.detail_slug, c.model_slug, c.brand_slug, c.online_year, c.price_bn, c.control,
  CAST(greatest(0, 2019 - c.online_year) AS INTEGER) AS used_years,
  floor(((c.price_bn - a.abn) * s.k + a.ap) * 100 + 0.5 + 1e-6) / 100 AS median_price,
  DATE '2019-07-01' AS update_time
FROM catalog c JOIN anchors a USING (brand_slug, model_slug, online_year)
LEFT JOIN slopes s ON s.used_years = greatest(0, 2019 - c.online_year)
WHERE c.price_bn IS NOT NULL
