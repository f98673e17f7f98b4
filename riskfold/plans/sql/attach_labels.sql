-- Delinquency rows joined to every outcome label of their account.
SELECT d.* EXCLUDE (label), o.label
FROM delinquency_summary d JOIN outcome_labels o ON d.entity = o.entity
