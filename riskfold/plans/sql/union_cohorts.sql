-- All cleaned list lines stacked, label 1 for approved and rejected lists, 0 for no_status.
SELECT cohort, line_no, id, CASE WHEN cohort = 'no_status' THEN 0 ELSE 1 END AS label FROM (
  SELECT cohort, line_no,
         trim(regexp_replace(raw_id, '^\x{FEFF}', ''), ' ' || chr(9) || chr(13) || chr(10)) AS id
  FROM cohort_ids)
WHERE id <> ''
