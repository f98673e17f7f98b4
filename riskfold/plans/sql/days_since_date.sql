-- Days from snapshot and overdue dates (yyyyMMdd) to 2019-07-22; a missing date counts from 2019-07-01.
WITH d AS (
  SELECT entity,
         try_strptime(CAST(snap_date AS VARCHAR), '%Y%m%d') AS s,
         try_strptime(CAST(first_od_date AS VARCHAR), '%Y%m%d') AS f,
         try_strptime(CAST(last_od_date AS VARCHAR), '%Y%m%d') AS l,
         snap_date IS NULL AS s_null, first_od_date IS NULL AS f_null, last_od_date IS NULL AS l_null
  FROM delinquency_summary)
SELECT entity,
       CAST(CASE WHEN s_null THEN 21 ELSE date_diff('day', CAST(s AS DATE), DATE '2019-07-22') END AS INTEGER) AS snap_days,
       CAST(CASE WHEN f_null THEN 21 ELSE date_diff('day', CAST(f AS DATE), DATE '2019-07-22') END AS INTEGER) AS first_od_days,
       CAST(CASE WHEN l_null THEN 21 ELSE date_diff('day', CAST(l AS DATE), DATE '2019-07-22') END AS INTEGER) AS last_od_days
FROM d
