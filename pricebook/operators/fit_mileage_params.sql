-- One line of relative deviation from the (trim, province, model year) median on mileage per month.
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
med AS (SELECT detail_slug, province, online_year, median(price) AS m FROM sy GROUP BY ALL),
pts AS (
  SELECT (s.price - med.m) / med.m AS y,
    s.mile / (CASE WHEN 12 * (2019 - s.year) + 7 - s.month <= 0 THEN 1 ELSE 12 * (2019 - s.year) + 7 - s.month END) AS x
  FROM sy s JOIN med USING (detail_slug, province, online_year)
), kept AS (SELECT * FROM pts WHERE x IS NOT NULL AND x < 1),
fit AS (SELECT count(*) AS n, regr_slope(y, x) AS k, regr_intercept(y, x) AS b FROM kept)
SELECT CASE WHEN n >= 2 AND k IS NOT NULL AND NOT isnan(k) THEN k ELSE 0.0 END AS k,
       CASE WHEN n >= 2 AND k IS NOT NULL AND NOT isnan(k) THEN b ELSE 0.0 END AS b, n FROM fit
