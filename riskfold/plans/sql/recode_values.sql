-- Outcome labels flipped, with missing as its own class 2.
SELECT entity, month, CASE WHEN label IS NULL THEN 2 WHEN label = 0 THEN 1 WHEN label = 1 THEN 0 END AS label_code
FROM outcome_labels
