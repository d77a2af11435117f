-- Each trim's median wholesale-derived retail price against its book price.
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
), w AS (
  SELECT row_number() OVER () AS rid, detail_slug,
    price / (1.0::DOUBLE + (CASE WHEN control = '自动' THEN 0.055::DOUBLE ELSE 0.08::DOUBLE END) * (year - online_year)) AS s
  FROM clean WHERE type = 'sell'
), hit AS (
  SELECT w.rid, min(i.range) AS i FROM w, range(0, 10000) i
  WHERE w.s > 0
    AND (w.s + 0.03::DOUBLE * i.range) * (1.0::DOUBLE - greatest(0.101::DOUBLE, 0.34::DOUBLE * pow(w.s + 0.03::DOUBLE * i.range, -0.6::DOUBLE))) >= w.s
  GROUP BY w.rid
), ev AS (
  SELECT w.detail_slug, median(w.s + 0.03::DOUBLE * hit.i) AS evidence_price FROM w JOIN hit USING (rid) GROUP BY w.detail_slug
), bk AS (
  SELECT detail_slug, median_price AS book_price FROM (
    SELECT *, row_number() OVER (PARTITION BY detail_slug ORDER BY detail_model_slug NULLS LAST) AS rn
    FROM book WHERE price_bn IS NOT NULL AND median_price IS NOT NULL) WHERE rn = 1
)
SELECT ev.detail_slug, ev.evidence_price, bk.book_price,
  coalesce(bk.book_price IS NOT NULL AND (abs(ev.evidence_price - bk.book_price) <= 0.5
           OR abs(ev.evidence_price - bk.book_price) <= 0.15 * bk.book_price), false) AS accepted
FROM ev LEFT JOIN bk USING (detail_slug)
