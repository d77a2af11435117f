-- Per-province line of (price - base-trim median) on price, one row per geo city.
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
trims AS (
  SELECT detail_slug, max(brand_slug) AS brand_slug, max(model_slug) AS model_slug, max(online_year) AS online_year,
         max(price_bn) AS price_bn
  FROM sy WHERE price_bn IS NOT NULL GROUP BY detail_slug
), base AS (
  SELECT detail_slug FROM (
    SELECT *, row_number() OVER (PARTITION BY brand_slug, model_slug, online_year ORDER BY price_bn, detail_slug) AS rn
    FROM trims) WHERE rn = 1
), rows AS (SELECT * FROM sy WHERE detail_slug IN (SELECT detail_slug FROM base)),
med AS (SELECT detail_slug, median(price) AS m FROM rows GROUP BY detail_slug),
pts AS (SELECT r.province, r.price AS x, r.price - med.m AS y FROM rows r JOIN med USING (detail_slug) WHERE r.price < 100),
fits AS (
  SELECT province, count(*) AS n, regr_slope(y, x) AS k, regr_intercept(y, x) AS b FROM pts GROUP BY province
), ok AS (
  SELECT province,
    CASE WHEN n >= 2 AND k IS NOT NULL AND NOT isnan(k) AND b IS NOT NULL AND NOT isnan(b) THEN k ELSE 0.0 END AS k,
    CASE WHEN n >= 2 AND k IS NOT NULL AND NOT isnan(k) AND b IS NOT NULL AND NOT isnan(b) THEN b ELSE 0.0 END AS b
  FROM fits)
SELECT g.city, g.province, coalesce(ok.k, 0.0) AS k, coalesce(ok.b, 0.0) AS b
FROM (SELECT DISTINCT city, province FROM geo) g LEFT JOIN ok USING (province)
