-- Prices calibrated by source domain (one marketplace scaled by 0.96).
SELECT id, create_time, domain, price,
  price * (CASE WHEN domain = 'ucar01.example' THEN 0.96 ELSE 1.0 END) / 1.0 AS adjusted_price
FROM listings
