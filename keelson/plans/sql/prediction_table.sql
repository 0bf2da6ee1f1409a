-- Every (run, test passenger) pair with the run's current label or NULL.
WITH cur AS (
  SELECT run_id, passenger_id,
         (-max(struct_pack(t := scored_at, neg := -survived)).neg)::INTEGER AS survived,
         max(scored_at) AS scored_at, count(*) AS copies
  FROM submissions WHERE survived IN (0, 1)
  GROUP BY run_id, passenger_id
)
SELECT r.run_id, t.passenger_id, cur.survived
FROM model_runs r CROSS JOIN test_passengers t
LEFT JOIN cur ON cur.run_id = r.run_id AND cur.passenger_id = t.passenger_id
