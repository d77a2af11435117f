-- Book rows with descriptive columns re-read from the catalog; price, date and key kept.
SELECT b.detail_slug, c.detail_name, c.model_slug, c.model_name, c.brand_slug, c.brand_name, c.manufacturer,
  c.online_year, c.listed_year, c.price_bn, c.control, c.body, c.energy,
  CAST(CASE WHEN c.online_year IS NULL THEN NULL ELSE greatest(0, 2019 - c.online_year) END AS INTEGER) AS used_years,
  b.median_price, b.update_time, b.detail_model_slug
FROM book b LEFT JOIN catalog c USING (detail_slug)
