-- Missing fares take the mean of their own table.
WITH raw AS (
  SELECT passenger_id, 'train' AS part, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM train_passengers
  UNION ALL
  SELECT passenger_id, 'test', CASE WHEN isnan(fare) THEN NULL ELSE fare END FROM test_passengers
)
SELECT passenger_id, part, COALESCE(fare, avg(fare) OVER (PARTITION BY part)) AS fare FROM raw
