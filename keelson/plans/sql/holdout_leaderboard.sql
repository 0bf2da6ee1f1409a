-- Held-out accuracy and coverage of every run; ties share a rank.
WITH cur AS (
  SELECT run_id, passenger_id,
         (-max(struct_pack(t := scored_at, neg := -survived)).neg)::INTEGER AS survived,
         max(scored_at) AS scored_at, count(*) AS copies
  FROM submissions WHERE survived IN (0, 1)
  GROUP BY run_id, passenger_id
), total AS (SELECT count(*) AS n FROM test_outcomes),
h AS (
  SELECT cur.run_id, count(*) AS scored, count(*) FILTER (WHERE cur.survived = o.survived) AS correct
  FROM cur JOIN test_outcomes o USING (passenger_id) GROUP BY cur.run_id
), b AS (
  SELECT r.run_id, r.model, r.variant, COALESCE(scored, 0) AS scored, COALESCE(correct, 0) AS correct,
         CASE WHEN n > 0 THEN COALESCE(correct, 0)::DOUBLE / n END AS accuracy,
         CASE WHEN n > 0 THEN COALESCE(scored, 0)::DOUBLE / n END AS coverage
  FROM model_runs r LEFT JOIN h USING (run_id) CROSS JOIN total
)
SELECT *, (rank() OVER (ORDER BY accuracy DESC NULLS LAST))::INTEGER AS rank FROM b
