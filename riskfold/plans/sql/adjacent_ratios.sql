-- Payment success rate and amount per payment per horizon; zero or NULL denominators give NULL.
SELECT entity, obs_month,
       pay_ok_30d / nullif(pay_try_30d, 0) AS pay_rate_30d,
       pay_ok_90d / nullif(pay_try_90d, 0) AS pay_rate_90d,
       pay_ok_180d / nullif(pay_try_180d, 0) AS pay_rate_180d,
       pay_ok_365d / nullif(pay_try_365d, 0) AS pay_rate_365d,
       pay_amt_30d / nullif(pay_cnt_30d, 0) AS pay_avg_30d,
       pay_amt_90d / nullif(pay_cnt_90d, 0) AS pay_avg_90d,
       pay_amt_180d / nullif(pay_cnt_180d, 0) AS pay_avg_180d,
       pay_amt_365d / nullif(pay_cnt_365d, 0) AS pay_avg_365d
FROM applications
