-- Listings of trims with at least 5 rows having a non-null detail_name.
SELECT l.* FROM listings l
WHERE l.detail_slug IN (SELECT detail_slug FROM listings GROUP BY detail_slug HAVING count(detail_name) >= 5)
