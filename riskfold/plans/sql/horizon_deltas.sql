-- Increments between nested horizons of payment attempts and amounts.
SELECT entity, obs_month,
       pay_try_90d - pay_try_30d AS pay_try_90d_minus_30d,
       pay_try_180d - pay_try_90d AS pay_try_180d_minus_90d,
       pay_try_365d - pay_try_180d AS pay_try_365d_minus_180d,
       pay_amt_90d - pay_amt_30d AS pay_amt_90d_minus_30d,
       pay_amt_180d - pay_amt_90d AS pay_amt_180d_minus_90d,
       pay_amt_365d - pay_amt_180d AS pay_amt_365d_minus_180d
FROM applications
