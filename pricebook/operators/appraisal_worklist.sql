-- Per family, the cheapest catalog trim without a book price.
SELECT detail_slug, model_slug, brand_slug, online_year, price_bn, control,
  CAST(greatest(0, 2019 - online_year) AS INTEGER) AS used_years, CAST(NULL AS DOUBLE) AS median_price
FROM (
  SELECT *, row_number() OVER (PARTITION BY brand_slug, model_slug, online_year ORDER BY price_bn, detail_slug) AS rn
  FROM catalog
  WHERE price_bn IS NOT NULL
    AND detail_slug NOT IN (SELECT detail_slug FROM book WHERE median_price IS NOT NULL)
) WHERE rn = 1
