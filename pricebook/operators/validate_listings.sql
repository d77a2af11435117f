-- Listings passing the quality rules, with the province of their city.
SELECT l.*, g.province
FROM listings l
JOIN (SELECT DISTINCT city, province FROM geo) g ON l.city = g.city
WHERE l.price IS NOT NULL AND NOT isnan(l.price) AND l.price > 0
  AND l.price_bn IS NOT NULL AND NOT isnan(l.price_bn) AND l.price_bn > 0
  AND l.year <= 2019 AND l.month BETWEEN 1 AND 12
