-- 99 seeded standard requests over active 2016-2018 base trims, cities assigned in rotation.
WITH base AS (
  SELECT detail_slug FROM (
    SELECT *, row_number() OVER (PARTITION BY brand_slug, model_slug, online_year ORDER BY price_bn, detail_slug) AS rn
    FROM catalog WHERE price_bn IS NOT NULL) WHERE rn = 1
), cand AS (
  SELECT detail_model_slug, year FROM (
    SELECT *, row_number() OVER (PARTITION BY detail_model_slug ORDER BY id) AS rn FROM trims
    WHERE export_date = (SELECT max(export_date) FROM trims) AND status = 'Y' AND year BETWEEN 2016 AND 2018
      AND catalog_detail_id IN (SELECT detail_slug FROM base)) WHERE rn = 1
), pick AS (
  SELECT *, row_number() OVER (ORDER BY md5('7' || detail_model_slug), detail_model_slug) AS rank
  FROM cand ORDER BY md5('7' || detail_model_slug), detail_model_slug LIMIT 99
), k AS (SELECT count(*) AS k FROM pick),
cities AS (SELECT city, row_number() OVER (ORDER BY city_id) AS ci FROM (SELECT DISTINCT city, city_id FROM geo) ORDER BY city_id LIMIT 7)
SELECT CAST(p.rank AS INTEGER) AS rank, p.detail_model_slug AS model_detail_slug, c.city, p.year AS reg_year, 3 AS reg_month,
  2019 AS deal_year, 7 AS deal_month, CASE WHEN 2019 - p.year = 0 THEN 0.5 ELSE 2.0 * (2019 - p.year) END AS mile
FROM pick p CROSS JOIN k
LEFT JOIN cities c ON c.ci = CASE WHEN p.rank <= 6 * (k.k // 6) THEN (p.rank - 1) % 6 + 1 ELSE 7 END
