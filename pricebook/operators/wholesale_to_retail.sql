-- Wholesale prices restated as retail: the first s + 0.03 i (i < 10000) whose dealer net covers s.
WITH w AS (
  SELECT row_number() OVER () AS rid, id, create_time,
    price / (1.0::DOUBLE + (CASE WHEN control = '自动' THEN 0.055::DOUBLE ELSE 0.08::DOUBLE END) * (year - online_year)) AS s
  FROM listings WHERE type = 'sell' AND price IS NOT NULL AND NOT isnan(price)
), hit AS (
  SELECT w.rid, min(i.range) AS i FROM w, range(0, 10000) i
  WHERE w.s > 0
    AND (w.s + 0.03::DOUBLE * i.range) * (1.0::DOUBLE - greatest(0.101::DOUBLE, 0.34::DOUBLE * pow(w.s + 0.03::DOUBLE * i.range, -0.6::DOUBLE))) >= w.s
  GROUP BY w.rid
)
SELECT w.id, w.create_time, w.s, CASE WHEN w.s > 0 THEN w.s + 0.03::DOUBLE * hit.i END AS retail
FROM w LEFT JOIN hit USING (rid)
