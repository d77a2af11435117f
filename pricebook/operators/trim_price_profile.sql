-- All-years and same-year median price per public key and listing type.
WITH k AS (
  SELECT catalog_detail_id AS detail_slug, detail_model_slug FROM trims
  WHERE export_date = (SELECT max(export_date) FROM trims) AND catalog_detail_id IS NOT NULL
)
SELECT k.detail_model_slug, l.type, count(*) AS n, median(l.price) AS median_all,
  median(l.price) FILTER (WHERE l.year = l.online_year) AS median_same_year
FROM listings l JOIN k USING (detail_slug)
WHERE l.price IS NOT NULL AND NOT isnan(l.price) AND l.price > 0
GROUP BY k.detail_model_slug, l.type
