-- Delinquency rows of accounts on each cleaned ID list, once per list, with the list's label.
WITH ids AS (
  SELECT DISTINCT cohort, id FROM (
    SELECT cohort, trim(regexp_replace(raw_id, '^\x{FEFF}', ''), ' ' || chr(9) || chr(13) || chr(10)) AS id
    FROM cohort_ids)
  WHERE id <> '')
SELECT i.cohort, CASE WHEN i.cohort = 'no_status' THEN 0 ELSE 1 END AS label, d.* EXCLUDE (label, is_train)
FROM delinquency_summary d JOIN ids i ON d.entity = i.id
