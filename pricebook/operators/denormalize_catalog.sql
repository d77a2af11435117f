-- Latest-export public trims with model and brand from the category table.
WITH cur AS (SELECT * FROM trims WHERE export_date = (SELECT max(export_date) FROM trims)),
c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY slug ORDER BY id) AS rn FROM categories) WHERE rn = 1)
SELECT cur.id, cur.detail_model_slug, m.id AS model_id, m.name AS model_name, b.id AS brand_id, b.name AS brand_name,
  b.brand_area
FROM cur LEFT JOIN c m ON m.slug = cur.global_slug LEFT JOIN c b ON b.slug = m.parent
