-- Emission standard text normalised to its first character plus the digit of its first roman numeral.
WITH v AS (SELECT detail_slug, emission_standard, trim(emission_standard) AS t FROM catalog)
SELECT detail_slug, emission_standard,
  CASE WHEN t IS NULL OR t = '' OR t = '-' THEN NULL
       WHEN contains(lower(t), 'vii') THEN left(t, 1) || '7'
       WHEN contains(lower(t), 'vi') THEN left(t, 1) || '6'
       WHEN contains(lower(t), 'iv') THEN left(t, 1) || '4'
       WHEN contains(lower(t), 'v') THEN left(t, 1) || '5'
       WHEN contains(lower(t), 'iii') THEN left(t, 1) || '3'
       WHEN contains(lower(t), 'ii') THEN left(t, 1) || '2'
       WHEN contains(lower(t), 'i') THEN left(t, 1) || '1'
       ELSE left(t, 2) END AS standard
FROM v
