-- Share of non-missing values per application feature, kept when at least 10%.
WITH long AS (
  SELECT feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (SELECT * EXCLUDE (entity, obs_month, label) REPLACE (
          CAST(apply_month AS DOUBLE) AS apply_month, CAST(first_txn_month AS DOUBLE) AS first_txn_month,
          CAST(last_txn_month AS DOUBLE) AS last_txn_month, CAST(card_open_month AS DOUBLE) AS card_open_month,
          CAST(last_decline_month AS DOUBLE) AS last_decline_month,
          CAST(last_limit_change_month AS DOUBLE) AS last_limit_change_month) FROM applications)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*))))
SELECT feature, count(value) / CAST(count(*) AS DOUBLE) AS coverage, count(value) / CAST(count(*) AS DOUBLE) >= 0.10 AS kept
FROM long GROUP BY feature
