-- Catalog trims priced from the median retention of their age and brand origin.
WITH bk AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY detail_slug ORDER BY detail_model_slug NULLS LAST) AS rn
    FROM book WHERE price_bn IS NOT NULL AND median_price IS NOT NULL) WHERE rn = 1
), curves AS (
  SELECT model_slug, online_year, used_years, detail_slug, brand_slug,
    CASE WHEN price_bn = 0 THEN NULL ELSE median_price / price_bn END AS hedge
  FROM (SELECT *, row_number() OVER (PARTITION BY brand_slug, model_slug, online_year ORDER BY price_bn, detail_slug) AS rn FROM bk)
  WHERE rn = 1
), brands AS (
  SELECT outside_brand_id AS brand_slug, brand_area FROM (
    SELECT *, row_number() OVER (PARTITION BY outside_brand_id ORDER BY id) AS rn
    FROM categories WHERE outside_brand_id IS NOT NULL) WHERE rn = 1
), tbl AS (
  SELECT c.used_years, b.brand_area, median(c.hedge) AS h FROM curves c JOIN brands b USING (brand_slug)
  WHERE c.hedge IS NOT NULL AND b.brand_area IS NOT NULL GROUP BY c.used_years, b.brand_area
), t AS (
  SELECT cat.detail_slug, cat.price_bn, CAST(greatest(0, 2019 - cat.online_year) AS INTEGER) AS used_years, b.brand_area
  FROM catalog cat JOIN brands b USING (brand_slug) WHERE cat.price_bn IS NOT NULL AND b.brand_area IS NOT NULL
)
SELECT t.detail_slug, t.used_years, t.brand_area, floor(tbl.h * 1000 + 0.5 + 1e-6) / 1000 AS hedge,
  floor(t.price_bn * (floor(tbl.h * 1000 + 0.5 + 1e-6) / 1000) * 1000 + 0.5 + 1e-6) / 1000 AS price
FROM t LEFT JOIN tbl USING (used_years, brand_area)
