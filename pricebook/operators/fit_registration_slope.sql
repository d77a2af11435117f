-- Through-origin slope of rate on registration lag, overall and per gearbox.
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
), med AS (
  SELECT detail_slug, CAST(year - online_year AS INTEGER) AS warehouse_year, median(price) AS median_price,
         max(control) AS control
  FROM clean GROUP BY detail_slug, year - online_year
), q AS (
  SELECT *, max(CASE WHEN warehouse_year = 0 THEN median_price END) OVER (PARTITION BY detail_slug) AS base_price,
         count(*) OVER (PARTITION BY detail_slug) AS cnt
  FROM med
), pts AS (
  SELECT warehouse_year AS x, (median_price - base_price) / base_price AS y, control
  FROM q WHERE base_price IS NOT NULL AND cnt >= 2
)
SELECT 'all' AS segment, CASE WHEN sum(x * x) = 0 THEN NULL ELSE sum(x * y) / sum(x * x) END AS k, count(*) AS n FROM pts
UNION ALL
SELECT control, CASE WHEN sum(x * x) = 0 THEN NULL ELSE sum(x * y) / sum(x * x) END, count(*) FROM pts
WHERE control IS NOT NULL GROUP BY control
