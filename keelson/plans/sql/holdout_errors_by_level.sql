-- Wrong held-out predictions of every run, by feature and level.
WITH feat AS (
WITH raw AS (
  SELECT passenger_id, survived, 'train' AS part, pclass, name, sex,
         CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare0, sibsp + parch AS fam
  FROM train_passengers
  UNION ALL
  SELECT passenger_id, NULL::INTEGER, 'test', pclass, name, sex,
         CASE WHEN isnan(fare) THEN NULL ELSE fare END, sibsp + parch
  FROM test_passengers
), filled AS (
  SELECT *, COALESCE(fare0, -0.5) AS ff, COALESCE(fam, -1) AS fm FROM raw
)
SELECT passenger_id, part, survived,
       COALESCE(pclass, -1)::INTEGER AS pclass,
       COALESCE(sex, 'Unknown') AS sex,
       CASE WHEN ff >= -1 AND ff < 0 THEN 'Unknown' WHEN ff >= 0 AND ff < 10.5 THEN '10.5_below'
            WHEN ff >= 10.5 AND ff < 75 THEN '10.5_to_75' WHEN ff >= 75 AND ff < 1500 THEN '75_above' END AS fare,
       CASE WHEN fm >= -1 AND fm < -0.1 THEN 'Unknown' WHEN fm >= -0.1 AND fm < 0.1 THEN '0'
            WHEN fm >= 0.1 AND fm < 4 THEN '4_below' WHEN fm >= 4 AND fm < 50 THEN '4_above' END AS sibsp_parch,
       CASE WHEN contains(name, 'Master') THEN 'Yes' ELSE 'No' END AS name_master,
       CASE WHEN pclass = 3 AND sex = 'female' AND fare0 > 24 THEN 'Yes' ELSE 'No' END AS fem_hfare_pcl3
FROM filled
), current AS (
WITH cur AS (
  SELECT run_id, passenger_id,
         (-max(struct_pack(t := scored_at, neg := -survived)).neg)::INTEGER AS survived,
         max(scored_at) AS scored_at, count(*) AS copies
  FROM submissions WHERE survived IN (0, 1)
  GROUP BY run_id, passenger_id
)
SELECT run_id, passenger_id, survived, scored_at, copies FROM cur
), counted AS (
  SELECT c.run_id, c.survived AS said, o.survived AS truth, f.* EXCLUDE (survived)
  FROM current c JOIN test_outcomes o USING (passenger_id) JOIN feat f USING (passenger_id)
  WHERE f.part = 'test'
), long AS (
  SELECT run_id, said, truth, 'pclass' AS feature, pclass::VARCHAR AS level FROM counted
  UNION ALL SELECT run_id, said, truth, 'sex' AS feature, sex::VARCHAR AS level FROM counted
  UNION ALL SELECT run_id, said, truth, 'fare' AS feature, fare::VARCHAR AS level FROM counted
  UNION ALL SELECT run_id, said, truth, 'sibsp_parch' AS feature, sibsp_parch::VARCHAR AS level FROM counted
  UNION ALL SELECT run_id, said, truth, 'name_master' AS feature, name_master::VARCHAR AS level FROM counted
  UNION ALL SELECT run_id, said, truth, 'fem_hfare_pcl3' AS feature, fem_hfare_pcl3::VARCHAR AS level FROM counted
)
SELECT run_id, feature, level, count(*) AS scored,
       count(*) FILTER (said = 1 AND truth = 0) AS false_positives, count(*) FILTER (said = 0 AND truth = 1) AS false_negatives,
       count(*) FILTER (said <> truth) / count(*) AS error_rate
FROM long GROUP BY run_id, feature, level
