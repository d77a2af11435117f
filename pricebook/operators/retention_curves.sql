-- Book price over list price of each family's base trim.
WITH bk AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY detail_slug ORDER BY detail_model_slug NULLS LAST) AS rn
    FROM book WHERE price_bn IS NOT NULL AND median_price IS NOT NULL) WHERE rn = 1
)
SELECT model_slug, online_year, used_years, detail_slug,
  CASE WHEN price_bn = 0 THEN NULL ELSE median_price / price_bn END AS hedge
FROM (SELECT *, row_number() OVER (PARTITION BY brand_slug, model_slug, online_year ORDER BY price_bn, detail_slug) AS rn FROM bk)
WHERE rn = 1
