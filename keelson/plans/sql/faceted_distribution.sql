-- Survival by age within class and sex, and by fare within sex for class 3.
WITH t AS (SELECT survived, pclass, sex, age, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare0 FROM train_passengers),
f AS (
  SELECT 'age_by_class_sex' AS facet, pclass, sex, floor(age / 5) * 5 AS bucket, survived FROM t
  UNION ALL
  SELECT 'fare_by_sex_class3', 3, sex, floor(fare0 / 10) * 10, survived FROM t WHERE pclass = 3
)
SELECT facet, pclass::INTEGER AS pclass, sex, bucket::DOUBLE AS bucket, count(*) AS "rows",
       count(*) FILTER (WHERE survived = 1) AS positive
FROM f GROUP BY ALL
