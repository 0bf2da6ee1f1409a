-- Survival counts along fare (buckets of 10) and family size.
WITH t AS (
  SELECT survived, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare0, sibsp + parch AS fam FROM train_passengers
), d AS (
  SELECT 'fare' AS dimension, floor(fare0 / 10) * 10 AS bucket, survived FROM t
  UNION ALL
  SELECT 'family', fam::DOUBLE, survived FROM t
)
SELECT dimension, bucket::DOUBLE AS bucket, count(*) AS "rows", count(*) FILTER (WHERE survived = 1) AS positive,
       (count(*) FILTER (WHERE survived = 1))::DOUBLE / count(*) AS positive_rate
FROM d GROUP BY dimension, bucket
