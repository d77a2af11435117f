-- Per model, the first grid rate k (0, -0.001, ...) whose next value fits retention worse.
WITH bk AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY detail_slug ORDER BY detail_model_slug NULLS LAST) AS rn
    FROM book WHERE price_bn IS NOT NULL AND median_price IS NOT NULL) WHERE rn = 1
), curves AS (
  SELECT model_slug, online_year, used_years, detail_slug, brand_slug,
    CASE WHEN price_bn = 0 THEN NULL ELSE median_price / price_bn END AS hedge
  FROM (SELECT *, row_number() OVER (PARTITION BY brand_slug, model_slug, online_year ORDER BY price_bn, detail_slug) AS rn FROM bk)
  WHERE rn = 1
), pts AS (SELECT model_slug, CAST(used_years AS DOUBLE) AS x, hedge AS y FROM curves WHERE hedge IS NOT NULL),
errs AS (
  SELECT p.model_slug, g.range AS j, sum(pow(p.y - 1.0 * exp(-g.range * 0.001 * p.x), 2)) AS err, count(*) AS n
  FROM pts p, range(1000) g GROUP BY p.model_slug, g.range
), nx AS (SELECT *, lead(err) OVER (PARTITION BY model_slug ORDER BY j) AS nxt FROM errs)
SELECT model_slug, -j * 0.001 AS k, err, n FROM (
  SELECT *, row_number() OVER (PARTITION BY model_slug ORDER BY j) AS rn FROM nx WHERE nxt > err OR nxt IS NULL)
WHERE rn = 1
