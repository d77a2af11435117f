-- One standard request per matched base trim and gearbox, keyed for an outside price source.
WITH base AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY brand_slug, model_slug, online_year, control ORDER BY price_bn, detail_slug) AS rn
    FROM catalog WHERE price_bn IS NOT NULL AND control IS NOT NULL) WHERE rn = 1
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY detail_slug ORDER BY cos_similar DESC, model_id, origin_name) AS rn
    FROM matches WHERE cos_similar IS NOT NULL) WHERE rn = 1
), r AS (
  SELECT base.detail_slug, base.control, best.model_id, CAST(least(base.online_year, 2019) AS INTEGER) AS reg_year
  FROM base JOIN best USING (detail_slug)
)
SELECT DISTINCT detail_slug, control, model_id, reg_year, 3 AS reg_month,
  CASE WHEN 2019 - reg_year = 0 THEN 0.5 ELSE 2.0 * (2019 - reg_year) END AS mile,
  'q' || model_id || '-' || reg_year || '-3-' || printf('%.2f', CASE WHEN 2019 - reg_year = 0 THEN 0.5 ELSE 2.0 * (2019 - reg_year) END) AS request_key
FROM r
