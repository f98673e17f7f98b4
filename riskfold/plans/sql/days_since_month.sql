-- Days from the 1st of month, open_month and last_repay_month (yyyyMM) to 2019-06-01; NULL counts as June 2019.
WITH d AS (
  SELECT entity, month,
         coalesce(month, 201906) AS m, coalesce(open_month, 201906) AS o, coalesce(last_repay_month, 201906) AS l
  FROM account_months)
SELECT entity, month,
       CAST(date_diff('day', CAST(try_strptime(CAST(m AS VARCHAR) || '01', '%Y%m%d') AS DATE), DATE '2019-06-01') AS INTEGER) AS month_days,
       CAST(date_diff('day', CAST(try_strptime(CAST(o AS VARCHAR) || '01', '%Y%m%d') AS DATE), DATE '2019-06-01') AS INTEGER) AS open_month_days,
       CAST(date_diff('day', CAST(try_strptime(CAST(l AS VARCHAR) || '01', '%Y%m%d') AS DATE), DATE '2019-06-01') AS INTEGER) AS last_repay_month_days
FROM d
