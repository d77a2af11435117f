-- Refresh step 1 per gearbox: re-anchor prior-book families with retail evidence, carry the others forward.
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
), ev AS (SELECT * FROM clean WHERE type = 'personal' AND control IN ('自动', '手动')),
med AS (
  SELECT control, detail_slug, max(model_slug) AS model_slug, max(price_bn) AS price_bn,
         CAST(greatest(0, 2019 - max(online_year)) AS INTEGER) AS used_years, median(price) AS m
  FROM ev WHERE year = online_year AND price_bn IS NOT NULL GROUP BY control, detail_slug
), ranked AS (
  SELECT *, row_number() OVER w AS rn, first_value(price_bn) OVER w AS bn0, first_value(m) OVER w AS m0
  FROM med WINDOW w AS (PARTITION BY control, model_slug, used_years ORDER BY price_bn, detail_slug)
), deltas AS (
  SELECT control, used_years, price_bn - bn0 AS x, m - m0 AS y FROM ranked
  WHERE rn > 1 AND price_bn - bn0 <= 100 AND m - m0 > 0
), slopes AS (
  SELECT control, used_years, CASE WHEN sum(x * x) = 0 THEN NULL ELSE sum(x * y) / sum(x * x) END AS k
  FROM deltas GROUP BY control, used_years HAVING count(*) >= 2
), cap AS (
  SELECT control, detail_slug, least(median(price) FILTER (WHERE year = online_year), median(price)) AS capped
  FROM ev GROUP BY control, detail_slug HAVING count(*) FILTER (WHERE year = online_year) > 0
), gcat AS (SELECT * FROM catalog WHERE control IN ('自动', '手动')),
cat AS (SELECT * FROM gcat WHERE price_bn IS NOT NULL),
anch AS (
  SELECT control, brand_slug, model_slug, online_year, price_bn AS abn, capped AS ap FROM (
    SELECT cat.*, cap.capped,
      row_number() OVER (PARTITION BY cat.control, brand_slug, model_slug, online_year ORDER BY cap.capped, cat.price_bn, cat.detail_slug) AS rn
    FROM cat JOIN cap USING (control, detail_slug)) WHERE rn = 1
), catbase AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY control, brand_slug, model_slug, online_year ORDER BY price_bn, detail_slug) AS rn
                 FROM cat) WHERE rn = 1
), fresh AS (
  SELECT cb.detail_slug, floor(((cb.price_bn - a.abn) * s.k + a.ap) * 100 + 0.5 + 1e-6) / 100 AS newp
  FROM catbase cb JOIN anch a USING (control, brand_slug, model_slug, online_year)
  LEFT JOIN slopes s ON s.control = cb.control AND s.used_years = greatest(0, 2019 - cb.online_year)
), bk AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY control, detail_slug ORDER BY detail_model_slug NULLS LAST) AS rn
    FROM book WHERE control IN ('自动', '手动') AND price_bn IS NOT NULL AND median_price IS NOT NULL) WHERE rn = 1
), pbase AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY control, brand_slug, model_slug, online_year ORDER BY price_bn, detail_slug) AS rn
                 FROM bk) WHERE rn = 1
), upd AS (
  SELECT p.control, p.brand_slug, p.model_slug, p.online_year, p.price_bn AS abn,
    coalesce(f.newp, p.median_price) AS ap, CASE WHEN f.newp IS NOT NULL THEN DATE '2019-07-01' ELSE p.update_time END AS ut
  FROM pbase p LEFT JOIN (SELECT * FROM fresh WHERE newp IS NOT NULL) f USING (detail_slug)
  WHERE EXISTS (SELECT 1 FROM gcat g WHERE g.detail_slug = p.detail_slug AND g.control = p.control)
)
SELECT c.detail_slug, c.model_slug, c.brand_slug, c.online_year, c.price_bn, c.control,
  CAST(greatest(0, 2019 - c.online_year) AS INTEGER) AS used_years,
  floor(((c.price_bn - u.abn) * s.k + u.ap) * 100 + 0.5 + 1e-6) / 100 AS median_price, u.ut AS update_time,
  floor(((c.price_bn - u.abn) * s.k + u.ap) * 100 + 0.5 + 1e-6) / 100 AS step1_price
FROM cat c JOIN upd u USING (control, brand_slug, model_slug, online_year)
LEFT JOIN slopes s ON s.control = c.control AND s.used_years = greatest(0, 2019 - c.online_year)
