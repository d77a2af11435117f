-- Each catalog family's cheapest trim by list price (ties: lower trim id).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY brand_slug, model_slug, online_year ORDER BY price_bn, detail_slug) AS rn
  FROM catalog WHERE price_bn IS NOT NULL
) WHERE rn = 1
