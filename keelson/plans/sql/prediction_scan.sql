-- One earlier run's current labels, ids outside the test table kept.
WITH cur AS (
  SELECT run_id, passenger_id,
         (-max(struct_pack(t := scored_at, neg := -survived)).neg)::INTEGER AS survived,
         max(scored_at) AS scored_at, count(*) AS copies
  FROM submissions WHERE survived IN (0, 1)
  GROUP BY run_id, passenger_id
)
SELECT passenger_id, survived FROM cur WHERE run_id = 'run-6a0b77'
