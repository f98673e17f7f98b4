-- Actual against predicted class (score above 0.5) per model version, all four cells.
WITH scored AS (
  SELECT model_version, label, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM score_log WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
cells AS (
  SELECT v.model_version, l.label, p.prediction
  FROM (SELECT DISTINCT model_version FROM scored) v,
       (VALUES (0), (1)) l(label), (VALUES (0), (1)) p(prediction))
SELECT c.model_version, c.label, c.prediction, count(s.model_version) AS n
FROM cells c LEFT JOIN scored s
  ON s.model_version = c.model_version AND s.label = c.label AND s.prediction = c.prediction
GROUP BY c.model_version, c.label, c.prediction
