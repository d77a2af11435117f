-- Book rows taking their trim's capped retail median where it has one.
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
), cap AS (
  SELECT detail_slug, least(median(price) FILTER (WHERE year = online_year), median(price)) AS capped
  FROM clean WHERE type = 'personal' GROUP BY detail_slug HAVING count(*) FILTER (WHERE year = online_year) > 0
)
SELECT b.* REPLACE (coalesce(cap.capped, b.median_price) AS median_price), coalesce(cap.capped, b.median_price) AS step2_price
FROM book b LEFT JOIN cap USING (detail_slug)
