-- Deal prices restated at the grade expected for the car's age.
WITH p AS (
  SELECT id, price,
    CASE WHEN regexp_full_match(year, '[0-9]+\.[0-9]+') THEN TRY_CAST(split_part(year, '.', 1) AS INTEGER) END AS y,
    CASE condition WHEN '优秀' THEN 'excellent' WHEN '较好' THEN 'good' WHEN '一般' THEN 'fair' END AS condition
  FROM deals
), e AS (
  SELECT *, CASE WHEN y IS NULL THEN NULL WHEN 2019 - y <= 2 THEN 'excellent' WHEN 2019 - y <= 8 THEN 'good'
                 WHEN 2019 - y <= 11 THEN 'fair' ELSE 'bad' END AS expected FROM p
)
SELECT id, condition, expected, price,
  CASE WHEN condition IS NULL OR y IS NULL THEN NULL
       WHEN condition = expected THEN floor(price * 100 + 0.5 + 1e-6) / 100
       ELSE floor(price
         / (CASE condition WHEN 'excellent' THEN 1.04::DOUBLE WHEN 'good' THEN 1.0::DOUBLE WHEN 'fair' THEN 0.95::DOUBLE ELSE 0.89::DOUBLE END)
         * (CASE expected WHEN 'excellent' THEN 1.04::DOUBLE WHEN 'good' THEN 1.0::DOUBLE WHEN 'fair' THEN 0.95::DOUBLE ELSE 0.89::DOUBLE END)
         * 100 + 0.5 + 1e-6) / 100 END AS normalized
FROM e
