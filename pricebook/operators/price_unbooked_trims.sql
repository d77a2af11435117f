-- Catalog trims without a book price, priced by their family's appraisal or their brand origin's retention.
WITH bk AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY detail_slug ORDER BY detail_model_slug NULLS LAST) AS rn
    FROM book WHERE price_bn IS NOT NULL AND median_price IS NOT NULL) WHERE rn = 1
), base AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY brand_slug, model_slug, online_year ORDER BY price_bn, detail_slug) AS r FROM bk)
  WHERE r = 1 AND price_bn <> 0
), brands AS (
  SELECT outside_brand_id AS brand_slug, arg_min(coalesce(brand_area, ''), id) AS brand_area
  FROM categories WHERE outside_brand_id IS NOT NULL GROUP BY ALL
), origin AS (
  SELECT used_years, brand_area, median(median_price / price_bn) AS h
  FROM base JOIN brands USING (brand_slug) WHERE brand_area <> '' GROUP BY ALL
), hand AS (
  SELECT brand_slug, model_slug, online_year, median_price / price_bn AS k FROM appraisals
  WHERE median_price IS NOT NULL AND price_bn > 0
  QUALIFY row_number() OVER (PARTITION BY brand_slug, model_slug, online_year
                             ORDER BY appraised_at DESC, median_price DESC, detail_slug) = 1
), t AS (
  SELECT detail_slug, brand_slug, model_slug, online_year, price_bn, CAST(greatest(0, 2019 - online_year) AS INTEGER) AS used_years
  FROM catalog WHERE price_bn IS NOT NULL
    AND detail_slug NOT IN (SELECT detail_slug FROM book WHERE median_price IS NOT NULL AND detail_slug IS NOT NULL)
), r AS (
  SELECT t.*, CASE WHEN k IS NOT NULL THEN 'appraisal' WHEN h IS NOT NULL THEN 'retention' END AS source,
    floor(coalesce(k, h) * 1000 + 0.5 + 1e-6) / 1000 AS rate
  FROM t LEFT JOIN hand USING (brand_slug, model_slug, online_year) LEFT JOIN brands USING (brand_slug)
  LEFT JOIN origin USING (used_years, brand_area)
)
SELECT detail_slug, used_years, source, rate, floor(price_bn * rate * 1000 + 0.5 + 1e-6) / 1000 AS price FROM r
