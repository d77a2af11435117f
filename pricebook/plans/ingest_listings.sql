-- Distinct listings (NaN price as null) passing the quality rules, with province.
WITH d AS (
  SELECT * REPLACE (CASE WHEN isnan(price) THEN NULL ELSE price END AS price) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, create_time) AS rn FROM listings) WHERE rn = 1
)
SELECT d.* EXCLUDE (rn), g.province
FROM d JOIN (SELECT DISTINCT city, province FROM geo) g ON d.city = g.city
WHERE d.price IS NOT NULL AND d.price > 0
  AND d.price_bn IS NOT NULL AND NOT isnan(d.price_bn) AND d.price_bn > 0
  AND d.year <= 2019 AND d.month BETWEEN 1 AND 12
