-- Listing and book coverage counts in one row.
SELECT
  (SELECT count(*) FROM listings) AS n_rows,
  (SELECT count(DISTINCT id) FROM listings) AS n_ids,
  (SELECT count(DISTINCT brand_slug) FROM listings) AS n_brands,
  (SELECT count(DISTINCT model_slug) FROM listings) AS n_models,
  (SELECT count(DISTINCT detail_slug) FROM listings) AS n_trims,
  (SELECT count(*) FROM book) AS book_rows,
  (SELECT count(DISTINCT brand_slug) FROM book) AS book_brands,
  (SELECT count(DISTINCT model_slug) FROM book) AS book_models,
  (SELECT count(DISTINCT detail_slug) FROM book) AS book_trims,
  (SELECT count(*) FROM (SELECT DISTINCT detail_slug FROM listings WHERE detail_slug IS NOT NULL
                         INTERSECT SELECT DISTINCT detail_slug FROM book)) AS covered_trims
