-- Mean-fill feature table: each table's missing fares take that table's mean fare.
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
