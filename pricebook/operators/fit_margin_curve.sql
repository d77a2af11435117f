-- Dealer margin curve y = c * x^k on a grid: per c the k before the first rise of the error, best c overall.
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
), pairs AS (
  SELECT median(price) FILTER (WHERE type = 'personal') AS x,
         (median(price) FILTER (WHERE type = 'personal') - median(price) FILTER (WHERE type = 'sell'))
           / median(price) FILTER (WHERE type = 'personal') AS y
  FROM clean GROUP BY detail_slug
  HAVING count(*) FILTER (WHERE type = 'personal') > 0 AND count(*) FILTER (WHERE type = 'sell') > 0
), sums AS (
  SELECT g.range AS j, -g.range * 0.01 AS k, sum(y * y) AS syy, sum(y * pow(x, -g.range * 0.01)) AS sye,
         sum(pow(x, -g.range * 0.01) * pow(x, -g.range * 0.01)) AS see, count(*) AS n
  FROM pairs, range(1000) g GROUP BY g.range
), grid AS (
  SELECT cc.range * 0.01 AS c, sums.j, sums.k, sums.n,
         syy - 2 * (cc.range * 0.01) * sye + (cc.range * 0.01) * (cc.range * 0.01) * see AS err
  FROM range(1, 1000) cc, sums
), nx AS (SELECT *, lead(err) OVER (PARTITION BY c ORDER BY j) AS nxt FROM grid),
stop AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY c ORDER BY j) AS rn FROM nx WHERE nxt > err OR nxt IS NULL)
  WHERE rn = 1
)
SELECT c, k, err, n FROM stop ORDER BY err, c LIMIT 1
