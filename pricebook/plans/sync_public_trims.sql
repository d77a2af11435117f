-- Current public trims plus vanished keys marked 'D', emissions standardised, lifecycle years filled.
WITH cur AS (SELECT * FROM trims WHERE export_date = (SELECT max(export_date) FROM trims)),
gone AS (
  SELECT * EXCLUDE (rn) REPLACE ('D' AS status) FROM (
    SELECT *, row_number() OVER (PARTITION BY detail_model_slug ORDER BY export_date DESC, id) AS rn
    FROM trims WHERE detail_model_slug NOT IN (SELECT detail_model_slug FROM cur)) WHERE rn = 1
), m AS (SELECT * EXCLUDE (export_date) FROM cur UNION ALL SELECT * EXCLUDE (export_date) FROM gone),
e AS (SELECT *, trim(emission_standard) AS t FROM m)
SELECT id, detail_model, detail_model_slug, global_slug, price_bn, year,
  CAST(CASE WHEN delisted_year IS NULL THEN year - 1 ELSE listed_year END AS INTEGER) AS listed_year,
  CAST(coalesce(delisted_year, 2019) AS INTEGER) AS delisted_year, volume, control,
  CASE WHEN t IS NULL OR t = '' OR t = '-' THEN NULL
       WHEN contains(lower(t), 'vii') THEN left(t, 1) || '7' WHEN contains(lower(t), 'vi') THEN left(t, 1) || '6'
       WHEN contains(lower(t), 'iv') THEN left(t, 1) || '4' WHEN contains(lower(t), 'v') THEN left(t, 1) || '5'
       WHEN contains(lower(t), 'iii') THEN left(t, 1) || '3' WHEN contains(lower(t), 'ii') THEN left(t, 1) || '2'
       WHEN contains(lower(t), 'i') THEN left(t, 1) || '1' ELSE left(t, 2) END AS emission_standard,
  status, created_on, catalog_detail_id
FROM e
