-- City aliases (trailing 市 or 州) resolved to geo cities, with province and province id.
WITH g AS (SELECT DISTINCT city, province, province_id FROM geo),
l AS (SELECT id, create_time, city, trim(city) AS t FROM listings),
r AS (
  SELECT l.*, CASE
      WHEN l.t IN (SELECT city FROM g) THEN l.t
      WHEN (l.t LIKE '%市' OR l.t LIKE '%州') AND left(l.t, length(l.t) - 1) IN (SELECT city FROM g)
        THEN left(l.t, length(l.t) - 1)
      ELSE l.t END AS city_clean
  FROM l)
SELECT r.id, r.create_time, r.city, r.city_clean, g.province, g.province_id
FROM r LEFT JOIN g ON r.city_clean = g.city
