-- Listings whose trim is in the catalog.
SELECT * FROM listings WHERE detail_slug IN (SELECT detail_slug FROM catalog)
