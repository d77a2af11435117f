-- Catalog trims with their public keys from the latest export; null key when none.
SELECT c.detail_slug, k.detail_model_slug
FROM catalog c LEFT JOIN (
  SELECT DISTINCT catalog_detail_id, detail_model_slug FROM trims
  WHERE export_date = (SELECT max(export_date) FROM trims)) k ON k.catalog_detail_id = c.detail_slug
