-- Best-scoring outside candidate of each catalog base trim.
WITH base AS (
  SELECT detail_slug FROM (
    SELECT *, row_number() OVER (PARTITION BY brand_slug, model_slug, online_year ORDER BY price_bn, detail_slug) AS rn
    FROM catalog WHERE price_bn IS NOT NULL) WHERE rn = 1
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY detail_slug ORDER BY cos_similar DESC, model_id, origin_name) AS rn
    FROM matches WHERE cos_similar IS NOT NULL) WHERE rn = 1
)
SELECT base.detail_slug, best.model_id, best.origin_name, best.cos_similar, best.model_id IS NOT NULL AS matched
FROM base LEFT JOIN best USING (detail_slug)
