-- The first 100,000 distinct listing ids by md5('7' || id) are the training sample.
WITH ids AS (SELECT DISTINCT id FROM listings)
SELECT id, row_number() OVER (ORDER BY md5('7' || CAST(id AS VARCHAR)), id) <= 100000 AS train FROM ids
