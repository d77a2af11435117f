-- Brands and models in one parent-child table without outside ids.
SELECT id, name, slug, parent, mum, status, brand_area, popular FROM categories ORDER BY id
