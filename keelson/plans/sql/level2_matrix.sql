-- The six variant-A base models' current test labels side by side.
WITH cur AS (
  SELECT run_id, passenger_id,
         (-max(struct_pack(t := scored_at, neg := -survived)).neg)::INTEGER AS survived,
         max(scored_at) AS scored_at, count(*) AS copies
  FROM submissions WHERE survived IN (0, 1)
  GROUP BY run_id, passenger_id
), voters AS (
  SELECT model, run_id FROM (
    SELECT model, run_id, row_number() OVER (PARTITION BY model ORDER BY started_at, run_id) AS rn
    FROM model_runs WHERE variant = 'A'
  ) WHERE rn = 1
), v AS (
  SELECT cur.passenger_id, voters.model, cur.survived FROM cur JOIN voters USING (run_id)
)
SELECT t.passenger_id,
  (SELECT survived FROM v WHERE v.passenger_id = t.passenger_id AND model = 'logistic_regression') AS logistic_regression,
  (SELECT survived FROM v WHERE v.passenger_id = t.passenger_id AND model = 'random_forest') AS random_forest,
  (SELECT survived FROM v WHERE v.passenger_id = t.passenger_id AND model = 'gradient_boosting') AS gradient_boosting,
  (SELECT survived FROM v WHERE v.passenger_id = t.passenger_id AND model = 'regularized_boosting') AS regularized_boosting,
  (SELECT survived FROM v WHERE v.passenger_id = t.passenger_id AND model = 'multinomial_nb') AS multinomial_nb,
  (SELECT survived FROM v WHERE v.passenger_id = t.passenger_id AND model = 'knn') AS knn
FROM test_passengers t
