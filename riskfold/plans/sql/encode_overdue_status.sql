-- Rows per distinct repayment status with its ordinal code (exact match; anything else NULL).
SELECT repay_status,
       CASE repay_status WHEN '0' THEN 0 WHEN 'M1' THEN 1 WHEN 'M2' THEN 2 WHEN 'M3' THEN 3 WHEN 'M3+' THEN 4 END AS code,
       count(*) AS n
FROM account_months
GROUP BY repay_status
