-- Best-KS cuts of the delinquency counters: three rounds, each splitting the largest zone.
WITH labelled AS (SELECT label, od_score_life, od_cnt_life, od_m1_life, od_m2_life, od_m3_life, od_m4_life, od_m5p_life, od_small_life, od_large_life, od_cards_max_life, od_score_y1, od_cnt_y1, od_m1_y1, od_m2_y1, od_m3_y1, od_m4_y1, od_m5p_y1, od_small_y1, od_large_y1, od_cards_max_y1, od_score_h1, od_cnt_h1, od_m1_h1, od_m2_h1, od_m3_h1, od_m4_h1, od_m5p_h1, od_small_h1, od_large_h1, od_cards_max_h1 FROM delinquency_summary WHERE label IS NOT NULL),
-- Histogram of the 30 delinquency counters: good/bad counts per (feature, value).
hist AS (
  SELECT feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         count(*) FILTER (WHERE label = 0) AS good, count(*) FILTER (WHERE label = 1) AS bad
  FROM labelled UNPIVOT INCLUDE NULLS (value FOR feature IN (od_score_life, od_cnt_life, od_m1_life, od_m2_life, od_m3_life, od_m4_life, od_m5p_life, od_small_life, od_large_life, od_cards_max_life, od_score_y1, od_cnt_y1, od_m1_y1, od_m2_y1, od_m3_y1, od_m4_y1, od_m5p_y1, od_small_y1, od_large_y1, od_cards_max_y1, od_score_h1, od_cnt_h1, od_m1_h1, od_m2_h1, od_m3_h1, od_m4_h1, od_m5p_h1, od_small_h1, od_large_h1, od_cards_max_h1))
  GROUP BY 1, 2),
min_rows AS (
  SELECT feature, (sum(good) + sum(bad)) / 10.0 AS min_rows FROM hist WHERE value IS NOT NULL GROUP BY feature),
reg AS (SELECT feature, value, good, bad FROM hist WHERE value IS NOT NULL AND value >= 0),
zoned1 AS (
  SELECT r.feature, r.value, r.good, r.bad, 0 AS zone FROM reg r),
zstat1 AS (
  SELECT feature, zone, sum(good + bad) AS n, sum(good) AS g, sum(bad) AS b FROM zoned1 GROUP BY feature, zone),
zpick1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n DESC, zone ASC) AS rk FROM zstat1)
  WHERE rk = 1 AND g > 0 AND b > 0),
cand1 AS (
  SELECT z.feature, z.value, zp.n, zp.g, zp.b,
         sum(z.good) OVER w AS cg, sum(z.bad) OVER w AS cb
  FROM zoned1 z JOIN zpick1 zp ON z.feature = zp.feature AND z.zone = zp.zone
  WINDOW w AS (PARTITION BY z.feature ORDER BY z.value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
cut1 AS (
  SELECT feature, 1 AS round, value AS cut, num / (CAST(g AS DOUBLE) * CAST(b AS DOUBLE)) AS ks FROM (
    SELECT c.*, abs(CAST(cb AS HUGEINT) * g - CAST(cg AS HUGEINT) * b) AS num,
           row_number() OVER (PARTITION BY c.feature
                              ORDER BY abs(CAST(cb AS HUGEINT) * g - CAST(cg AS HUGEINT) * b) DESC, c.value ASC) AS rk
    FROM cand1 c JOIN min_rows m USING (feature)
    WHERE cg + cb >= m.min_rows AND n - (cg + cb) >= m.min_rows)
  WHERE rk = 1),
cuts1 AS (SELECT feature, cut FROM cut1),
zoned2 AS (
  SELECT r.feature, r.value, r.good, r.bad, (SELECT count(*) FROM cuts1 p WHERE p.feature = r.feature AND p.cut < r.value) AS zone FROM reg r WHERE r.feature IN (SELECT feature FROM cut1)),
zstat2 AS (
  SELECT feature, zone, sum(good + bad) AS n, sum(good) AS g, sum(bad) AS b FROM zoned2 GROUP BY feature, zone),
zpick2 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n DESC, zone ASC) AS rk FROM zstat2)
  WHERE rk = 1 AND g > 0 AND b > 0),
cand2 AS (
  SELECT z.feature, z.value, zp.n, zp.g, zp.b,
         sum(z.good) OVER w AS cg, sum(z.bad) OVER w AS cb
  FROM zoned2 z JOIN zpick2 zp ON z.feature = zp.feature AND z.zone = zp.zone
  WINDOW w AS (PARTITION BY z.feature ORDER BY z.value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
cut2 AS (
  SELECT feature, 2 AS round, value AS cut, num / (CAST(g AS DOUBLE) * CAST(b AS DOUBLE)) AS ks FROM (
    SELECT c.*, abs(CAST(cb AS HUGEINT) * g - CAST(cg AS HUGEINT) * b) AS num,
           row_number() OVER (PARTITION BY c.feature
                              ORDER BY abs(CAST(cb AS HUGEINT) * g - CAST(cg AS HUGEINT) * b) DESC, c.value ASC) AS rk
    FROM cand2 c JOIN min_rows m USING (feature)
    WHERE cg + cb >= m.min_rows AND n - (cg + cb) >= m.min_rows)
  WHERE rk = 1),
cuts2 AS (SELECT feature, cut FROM cut1 UNION ALL SELECT feature, cut FROM cut2),
zoned3 AS (
  SELECT r.feature, r.value, r.good, r.bad, (SELECT count(*) FROM cuts2 p WHERE p.feature = r.feature AND p.cut < r.value) AS zone FROM reg r WHERE r.feature IN (SELECT feature FROM cut2)),
zstat3 AS (
  SELECT feature, zone, sum(good + bad) AS n, sum(good) AS g, sum(bad) AS b FROM zoned3 GROUP BY feature, zone),
zpick3 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n DESC, zone ASC) AS rk FROM zstat3)
  WHERE rk = 1 AND g > 0 AND b > 0),
cand3 AS (
  SELECT z.feature, z.value, zp.n, zp.g, zp.b,
         sum(z.good) OVER w AS cg, sum(z.bad) OVER w AS cb
  FROM zoned3 z JOIN zpick3 zp ON z.feature = zp.feature AND z.zone = zp.zone
  WINDOW w AS (PARTITION BY z.feature ORDER BY z.value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
cut3 AS (
  SELECT feature, 3 AS round, value AS cut, num / (CAST(g AS DOUBLE) * CAST(b AS DOUBLE)) AS ks FROM (
    SELECT c.*, abs(CAST(cb AS HUGEINT) * g - CAST(cg AS HUGEINT) * b) AS num,
           row_number() OVER (PARTITION BY c.feature
                              ORDER BY abs(CAST(cb AS HUGEINT) * g - CAST(cg AS HUGEINT) * b) DESC, c.value ASC) AS rk
    FROM cand3 c JOIN min_rows m USING (feature)
    WHERE cg + cb >= m.min_rows AND n - (cg + cb) >= m.min_rows)
  WHERE rk = 1)
SELECT feature, round, cut, ks FROM (SELECT * FROM cut1 UNION ALL SELECT * FROM cut2 UNION ALL SELECT * FROM cut3)
