-- Delinquency counts and application payment attempts side by side per account (full outer join).
SELECT coalesce(d.entity, a.entity) AS entity, d.od_cnt_life, d.od_cnt_y1, d.od_cnt_h1,
       a.obs_month, a.pay_try_30d, a.pay_ok_30d, d.label
FROM (SELECT entity, od_cnt_life, od_cnt_y1, od_cnt_h1, label FROM delinquency_summary) d
FULL OUTER JOIN (SELECT entity, obs_month, pay_try_30d, pay_ok_30d FROM applications) a
  ON d.entity = a.entity
