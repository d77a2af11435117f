-- Priced listings whose per-trim z-score of price is at most 1.5.
WITH p AS (SELECT * FROM listings WHERE price IS NOT NULL AND NOT isnan(price)),
s AS (SELECT detail_slug, avg(price) AS m, stddev_samp(price) AS sd FROM p GROUP BY detail_slug)
SELECT p.* FROM p JOIN s USING (detail_slug)
WHERE (CASE WHEN s.sd IS NULL OR s.sd = 0 THEN 0 ELSE abs(p.price - s.m) / s.sd END) <= 1.5
