-- The latest crawl of each listing id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY create_time DESC) AS rn FROM listings
) WHERE rn = 1
