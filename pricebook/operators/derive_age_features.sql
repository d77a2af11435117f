-- Age, registration lag, same-year flag and mileage per month at 2019-07.
SELECT id, create_time,
  CAST(greatest(2019 - online_year, 0) AS INTEGER) AS used_years,
  CAST(year - online_year AS INTEGER) AS warehouse_year,
  year = online_year AS same_year,
  CAST(CASE WHEN 12 * (2019 - year) + 7 - month <= 0 THEN 1 ELSE 12 * (2019 - year) + 7 - month END AS INTEGER) AS months,
  mile / (CASE WHEN 12 * (2019 - year) + 7 - month <= 0 THEN 1 ELSE 12 * (2019 - year) + 7 - month END) AS mile_per_month
FROM listings
