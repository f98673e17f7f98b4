-- Overdue parts over the lifetime overdue count; zero, NULL or NaN operands give NULL.
WITH d AS (
  SELECT entity,
         CASE WHEN isnan(od_cnt_life) OR od_cnt_life = 0 THEN NULL ELSE od_cnt_life END AS den,
         CASE WHEN isnan(od_m1_life) THEN NULL ELSE od_m1_life END AS m1,
         CASE WHEN isnan(od_m2_life) THEN NULL ELSE od_m2_life END AS m2,
         CASE WHEN isnan(od_m3_life) THEN NULL ELSE od_m3_life END AS m3,
         CASE WHEN isnan(od_m4_life) THEN NULL ELSE od_m4_life END AS m4
  FROM delinquency_summary)
SELECT entity, m1 / den AS m1_share, m2 / den AS m2_share, m3 / den AS m3_share, m4 / den AS m4_share FROM d
