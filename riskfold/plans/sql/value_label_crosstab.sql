-- Good and bad counts per (counter, value) of labelled delinquency rows, NaN and NULL as one missing value.
SELECT feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       count(*) FILTER (WHERE label = 0) AS good, count(*) FILTER (WHERE label = 1) AS bad
FROM (SELECT label, od_score_life, od_cnt_life, od_m1_life, od_m2_life, od_m3_life, od_m4_life, od_m5p_life, od_small_life, od_large_life, od_cards_max_life, od_score_y1, od_cnt_y1, od_m1_y1, od_m2_y1, od_m3_y1, od_m4_y1, od_m5p_y1, od_small_y1, od_large_y1, od_cards_max_y1, od_score_h1, od_cnt_h1, od_m1_h1, od_m2_h1, od_m3_h1, od_m4_h1, od_m5p_h1, od_small_h1, od_large_h1, od_cards_max_h1 FROM delinquency_summary WHERE label IS NOT NULL)
UNPIVOT INCLUDE NULLS (value FOR feature IN (od_score_life, od_cnt_life, od_m1_life, od_m2_life, od_m3_life, od_m4_life, od_m5p_life, od_small_life, od_large_life, od_cards_max_life, od_score_y1, od_cnt_y1, od_m1_y1, od_m2_y1, od_m3_y1, od_m4_y1, od_m5p_y1, od_small_y1, od_large_y1, od_cards_max_y1, od_score_h1, od_cnt_h1, od_m1_h1, od_m2_h1, od_m3_h1, od_m4_h1, od_m5p_h1, od_small_h1, od_large_h1, od_cards_max_h1))
GROUP BY 1, 2
