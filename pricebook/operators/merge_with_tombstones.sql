-- Latest-export trims plus vanished keys (their last seen row) marked 'D'.
WITH cur AS (SELECT * FROM trims WHERE export_date = (SELECT max(export_date) FROM trims)),
gone AS (
  SELECT * EXCLUDE (rn) REPLACE ('D' AS status) FROM (
    SELECT *, row_number() OVER (PARTITION BY detail_model_slug ORDER BY export_date DESC, id) AS rn
    FROM trims WHERE detail_model_slug NOT IN (SELECT detail_model_slug FROM cur)) WHERE rn = 1
)
SELECT * EXCLUDE (export_date) FROM cur UNION ALL SELECT * EXCLUDE (export_date) FROM gone
