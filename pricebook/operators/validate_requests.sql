-- First parameter rule each distinct request breaks.
WITH r AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM requests) WHERE rn = 1
), t AS (
  SELECT request_id, city, model_detail_slug,
    CASE WHEN regexp_full_match(trim(mile), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(mile) AS DOUBLE) END AS mile,
    CASE WHEN regexp_full_match(trim(reg_month), '[+-]?[0-9]+') THEN TRY_CAST(trim(reg_month) AS BIGINT) END AS reg_month,
    CASE WHEN regexp_full_match(trim(deal_month), '[+-]?[0-9]+') THEN TRY_CAST(trim(deal_month) AS BIGINT) END AS deal_month,
    CASE WHEN regexp_full_match(trim(reg_year), '[+-]?[0-9]+') THEN TRY_CAST(trim(reg_year) AS BIGINT) END AS reg_year,
    CASE WHEN regexp_full_match(trim(deal_year), '[+-]?[0-9]+') THEN TRY_CAST(trim(deal_year) AS BIGINT) END AS deal_year
  FROM r
), v AS (
  SELECT *,
    CASE WHEN mile IS NULL THEN 'mile' WHEN mile < 0 THEN 'mile'
         WHEN reg_month IS NULL OR reg_month NOT BETWEEN 1 AND 12 THEN 'reg_month'
         WHEN deal_month IS NULL OR deal_month NOT BETWEEN 1 AND 12 THEN 'deal_month'
         WHEN reg_year IS NULL THEN 'reg_year' WHEN deal_year IS NULL THEN 'deal_year'
         WHEN deal_year - reg_year > 20 THEN 'deal_year - reg_year'
         WHEN deal_year * 12 + deal_month < reg_year * 12 + reg_month THEN 'deal_date' END AS error_field,
    CASE WHEN mile IS NULL THEN 'type' WHEN mile < 0 THEN 'value'
         WHEN reg_month IS NULL OR reg_month NOT BETWEEN 1 AND 12 THEN 'type'
         WHEN deal_month IS NULL OR deal_month NOT BETWEEN 1 AND 12 THEN 'type'
         WHEN reg_year IS NULL THEN 'type' WHEN deal_year IS NULL THEN 'type'
         WHEN deal_year - reg_year > 20 THEN 'value'
         WHEN deal_year * 12 + deal_month < reg_year * 12 + reg_month THEN 'type' END AS error_code
  FROM t
)
SELECT request_id, error_field, error_code FROM v
