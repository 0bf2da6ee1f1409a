-- Sorted training levels of the six sentinel features with names and positions.
WITH raw AS (
  SELECT passenger_id, survived, pclass, name, sex,
         CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare0,
         sibsp + parch AS fam
  FROM train_passengers
), feat AS (
  SELECT passenger_id, survived,
         COALESCE(pclass, -1) AS pclass,
         COALESCE(sex, 'Unknown') AS sex,
         CASE WHEN COALESCE(fare0, -0.5) >= -1 AND COALESCE(fare0, -0.5) < 0 THEN 'Unknown'
              WHEN COALESCE(fare0, -0.5) >= 0 AND COALESCE(fare0, -0.5) < 10.5 THEN '10.5_below'
              WHEN COALESCE(fare0, -0.5) >= 10.5 AND COALESCE(fare0, -0.5) < 75 THEN '10.5_to_75'
              WHEN COALESCE(fare0, -0.5) >= 75 AND COALESCE(fare0, -0.5) < 1500 THEN '75_above' END AS fare,
         CASE WHEN COALESCE(fam, -1) >= -1 AND COALESCE(fam, -1) < -0.1 THEN 'Unknown'
              WHEN COALESCE(fam, -1) >= -0.1 AND COALESCE(fam, -1) < 0.1 THEN '0'
              WHEN COALESCE(fam, -1) >= 0.1 AND COALESCE(fam, -1) < 4 THEN '4_below'
              WHEN COALESCE(fam, -1) >= 4 AND COALESCE(fam, -1) < 50 THEN '4_above' END AS sibsp_parch,
         CASE WHEN contains(name, 'Master') THEN 'Yes' ELSE 'No' END AS name_master,
         CASE WHEN pclass = 3 AND sex = 'female' AND fare0 > 24 THEN 'Yes' ELSE 'No' END AS fem_hfare_pcl3
  FROM raw
), dict AS (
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
)
SELECT position, feature, level, column_name FROM dict
