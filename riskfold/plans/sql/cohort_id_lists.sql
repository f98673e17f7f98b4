-- Cleaned ID list lines: byte-order mark and surrounding white space removed, blank lines dropped.
SELECT cohort, line_no, id FROM (
  SELECT cohort, line_no,
         trim(regexp_replace(raw_id, '^\x{FEFF}', ''), ' ' || chr(9) || chr(13) || chr(10)) AS id
  FROM cohort_ids)
WHERE id <> ''
