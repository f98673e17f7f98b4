-- avg, max, min (half-even, 3 places) and sum of the additive variables over each account's newest 3, 6 and 12 rows.
WITH ranked AS (
  SELECT entity,
         row_number() OVER (PARTITION BY entity ORDER BY month DESC NULLS LAST, loaded_at DESC) AS rn,
         spend_amt, spend_cnt, repay_amt, repay_cnt, cash_amt, cash_cnt, transfer_amt, transfer_cnt,
         fee_amt, inquiry_cnt, reward_pts
  FROM account_months),
long AS (
  SELECT entity, rn, variable, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM ranked UNPIVOT INCLUDE NULLS (value FOR variable IN (
    spend_amt, spend_cnt, repay_amt, repay_cnt, cash_amt, cash_cnt, transfer_amt, transfer_cnt,
    fee_amt, inquiry_cnt, reward_pts))),
windows AS (SELECT * FROM (VALUES (3), (6), (12)) t(n))
SELECT entity, CAST(w.n AS INTEGER) AS "window", variable,
       round_even(avg(value) * 1000, 0) / 1000 AS "avg",
       round_even(max(value) * 1000, 0) / 1000 AS "max",
       round_even(min(value) * 1000, 0) / 1000 AS "min",
       sum(value) AS "sum"
FROM long JOIN windows w ON long.rn <= w.n
GROUP BY entity, w.n, variable
