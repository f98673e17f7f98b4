-- Rows per label value of applications, NULL as its own group.
SELECT label, count(*) AS n FROM applications GROUP BY label
