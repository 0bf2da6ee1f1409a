-- Majority of the six base models and the stack per test passenger; a tie gives 0.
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
  SELECT cur.passenger_id, cur.survived FROM cur JOIN voters USING (run_id)
  WHERE voters.model IN ('logistic_regression', 'random_forest', 'gradient_boosting', 'regularized_boosting',
                         'multinomial_nb', 'knn', 'stack')
    AND cur.passenger_id IN (SELECT passenger_id FROM test_passengers)
)
SELECT passenger_id, count(*)::INTEGER AS votes, sum(survived)::INTEGER AS ones,
       CASE WHEN sum(survived) > count(*) - sum(survived) THEN 1 ELSE 0 END AS survived
FROM v GROUP BY passenger_id
