-- Area under the ROC curve per model version: share of (bad, good) pairs ranked right, ties half.
WITH scored AS (
  SELECT model_version, score, label FROM score_log
  WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
per_score AS (
  SELECT model_version, score, count(*) FILTER (WHERE label = 0) AS g, count(*) FILTER (WHERE label = 1) AS b
  FROM scored GROUP BY model_version, score),
acc AS (
  SELECT model_version, g, b,
         coalesce(sum(g) OVER (PARTITION BY model_version ORDER BY score
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS g_below
  FROM per_score),
tot AS (
  SELECT model_version, sum(b * (g_below + g / 2.0)) AS wins, sum(g) AS ng, sum(b) AS nb
  FROM acc GROUP BY model_version)
SELECT model_version,
       CASE WHEN ng > 0 AND nb > 0 THEN round_even(CAST(wins AS DOUBLE) / (CAST(ng AS DOUBLE) * nb), 4) END AS auc
FROM tot
