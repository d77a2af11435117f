-- Base trims priced above the same model's next model year.
WITH bk AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY detail_slug ORDER BY detail_model_slug NULLS LAST) AS rn
    FROM book WHERE price_bn IS NOT NULL AND median_price IS NOT NULL) WHERE rn = 1
), base AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY brand_slug, model_slug, online_year ORDER BY price_bn, detail_slug) AS rn FROM bk) WHERE rn = 1
), n AS (
  SELECT model_slug, online_year, detail_slug, median_price,
    lead(online_year) OVER (PARTITION BY model_slug ORDER BY online_year) AS next_year,
    lead(median_price) OVER (PARTITION BY model_slug ORDER BY online_year) AS next_year_price
  FROM base)
SELECT * FROM n WHERE median_price > next_year_price
