-- First 100 book rows from model year 2015 on, in catalog order.
SELECT CAST(row_number() OVER (ORDER BY brand_slug, model_slug, online_year, price_bn NULLS LAST, detail_slug,
                                detail_model_slug NULLS LAST) AS INTEGER) AS pos, *
FROM book WHERE online_year >= 2015
ORDER BY brand_slug, model_slug, online_year, price_bn NULLS LAST, detail_slug, detail_model_slug NULLS LAST
LIMIT 100
