-- The catalog trim of the same brand whose words are closest to the names typed on each deal.
WITH typed AS (
  SELECT DISTINCT id, origin_brand_name AS b, concat_ws(' ', origin_brand_name, origin_model_name, origin_detail_name) AS t FROM deals
), own AS (
  SELECT detail_slug, online_year, control, brand_name AS b, concat_ws(' ', brand_name, model_name, detail_name) AS t FROM catalog
), plain AS (
  SELECT 'deal' AS side, id, b, t FROM typed UNION ALL SELECT 'trim', detail_slug, b, t FROM own
), folded AS (
  SELECT side, id, list_transform([b, t], lambda s: list_sort(list_distinct(list_filter(string_split_regex(
    array_to_string(list_transform(string_split(s, ''), lambda c:
      CASE WHEN c = '' THEN c WHEN unicode(c) BETWEEN 65313 AND 65338 THEN chr(unicode(c) - 65216)
           WHEN unicode(c) BETWEEN 65281 AND 65374 THEN chr(unicode(c) - 65248)
           WHEN unicode(c) BETWEEN 65 AND 90 THEN chr(unicode(c) + 32) ELSE c END), ''),
    '[ \t\r\n\x{3000}]+'), lambda w: w <> '')))) AS w
  FROM plain
), scored AS (
  SELECT d.id, c.id AS detail_slug,
    round(len(list_intersect(d.w[2], c.w[2])) / sqrt(len(d.w[2]) * len(c.w[2])), 6) AS s
  FROM folded d JOIN folded c ON d.side = 'deal' AND c.side = 'trim' AND d.w[1] = c.w[1]
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY s DESC, detail_slug) AS rn FROM scored WHERE s >= 0.82) WHERE rn = 1
), keys AS (
  SELECT catalog_detail_id AS detail_slug, min(detail_model_slug) AS detail_model_slug FROM trims
  WHERE export_date = (SELECT max(export_date) FROM trims) GROUP BY 1
)
SELECT t.id, best.detail_slug, keys.detail_model_slug, own.online_year, own.control, best.s AS cos_similar
FROM (SELECT DISTINCT id FROM deals) t LEFT JOIN best USING (id)
LEFT JOIN own ON own.detail_slug = best.detail_slug LEFT JOIN keys ON keys.detail_slug = best.detail_slug
