-- Latest-export public trims with missing delisting years filled.
SELECT id, year,
  CAST(CASE WHEN delisted_year IS NULL THEN year - 1 ELSE listed_year END AS INTEGER) AS listed_year,
  CAST(coalesce(delisted_year, 2019) AS INTEGER) AS delisted_year
FROM trims WHERE export_date = (SELECT max(export_date) FROM trims)
