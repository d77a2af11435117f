-- Retail listings of automatic trims.
SELECT * FROM listings WHERE type = 'personal' AND control = '自动'
