-- Mean-recipe training rows encoded without each feature's first (smallest) level.
WITH fm AS (
WITH raw AS (
  SELECT passenger_id, survived, 'train' AS part, pclass, name, sex,
         CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare0, sibsp + parch AS fam
  FROM train_passengers
  UNION ALL
  SELECT passenger_id, NULL::INTEGER, 'test', pclass, name, sex,
         CASE WHEN isnan(fare) THEN NULL ELSE fare END, sibsp + parch
  FROM test_passengers
), means AS (
  SELECT part, avg(fare0) AS m FROM raw GROUP BY part
), filled AS (
  SELECT raw.*, COALESCE(fare0, m) AS ff, COALESCE(fam, -1) AS fm FROM raw JOIN means USING (part)
)
SELECT passenger_id, part, survived,
       COALESCE(pclass, -1)::INTEGER AS pclass,
       COALESCE(sex, 'Unknown') AS sex,
       CASE WHEN ff >= 0 AND ff < 10.5 THEN '10.5_below'
            WHEN ff >= 10.5 AND ff < 75 THEN '10.5_to_75' WHEN ff >= 75 AND ff < 1500 THEN '75_above' END AS fare,
       CASE WHEN fm >= -1 AND fm < -0.1 THEN 'Unknown' WHEN fm >= -0.1 AND fm < 0.1 THEN '0'
            WHEN fm >= 0.1 AND fm < 4 THEN '4_below' WHEN fm >= 4 AND fm < 50 THEN '4_above' END AS sibsp_parch,
       CASE WHEN contains(name, 'Master') THEN 'Yes' ELSE 'No' END AS name_master,
       CASE WHEN pclass = 3 AND sex = 'female' AND fare0 > 24 THEN 'Yes' ELSE 'No' END AS fem_hfare_pcl3
FROM filled
), feat AS (SELECT * FROM fm WHERE part = 'train'), tfeat AS (SELECT * FROM fm WHERE part = 'test'),
dict_full AS (
  SELECT (row_number() OVER (ORDER BY fo, num, level) - 1)::INTEGER AS position, feature, level,
         feature || '_' || level AS column_name
  FROM (
    SELECT DISTINCT 'pclass' AS feature, 0 AS fo, pclass::VARCHAR AS level, pclass AS num FROM feat
    UNION SELECT DISTINCT 'sex', 1, sex, NULL FROM feat WHERE sex IS NOT NULL
    UNION SELECT DISTINCT 'fare', 2, fare, NULL FROM feat WHERE fare IS NOT NULL
    UNION SELECT DISTINCT 'sibsp_parch', 3, sibsp_parch, NULL FROM feat WHERE sibsp_parch IS NOT NULL
    UNION SELECT DISTINCT 'name_master', 4, name_master, NULL FROM feat
    UNION SELECT DISTINCT 'fem_hfare_pcl3', 5, fem_hfare_pcl3, NULL FROM feat
  )
), dict AS (
  SELECT (row_number() OVER (ORDER BY position) - 1)::INTEGER AS position, feature, level, column_name
  FROM dict_full
  WHERE position > (SELECT min(d2.position) FROM dict_full d2 WHERE d2.feature = dict_full.feature)
)
SELECT f.passenger_id, f.survived, list(CASE WHEN (d.feature = 'pclass' AND f.pclass::VARCHAR = d.level) OR (d.feature = 'sex' AND f.sex = d.level)
                  OR (d.feature = 'fare' AND f.fare = d.level) OR (d.feature = 'sibsp_parch' AND f.sibsp_parch = d.level)
                  OR (d.feature = 'name_master' AND f.name_master = d.level)
                  OR (d.feature = 'fem_hfare_pcl3' AND f.fem_hfare_pcl3 = d.level) THEN 1.0 ELSE 0.0 END ORDER BY d.position) AS x
FROM feat f CROSS JOIN dict d
GROUP BY f.passenger_id, f.survived
