-- Sum of cash_amt per account over all its rows, NULL when no row has a value.
SELECT entity,
       sum(CASE WHEN isnan(cash_amt) THEN NULL ELSE cash_amt END) AS cash_sum,
       count(CASE WHEN isnan(cash_amt) THEN NULL ELSE cash_amt END) AS n_values
FROM account_months
GROUP BY entity
