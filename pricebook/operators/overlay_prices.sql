-- Book rows with the latest filled-in appraisal of their trim overlaid and dated 2019-07-01.
WITH up AS (
  SELECT detail_slug, median_price AS p FROM (
    SELECT *, row_number() OVER (PARTITION BY detail_slug ORDER BY appraised_at DESC, median_price DESC) AS rn
    FROM appraisals WHERE median_price IS NOT NULL) WHERE rn = 1
)
SELECT b.* REPLACE (coalesce(up.p, b.median_price) AS median_price,
  CASE WHEN up.p IS NOT NULL THEN DATE '2019-07-01' ELSE b.update_time END AS update_time)
FROM book b LEFT JOIN up USING (detail_slug)
