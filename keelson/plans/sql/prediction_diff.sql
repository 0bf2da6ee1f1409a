-- Passengers where the variant-A and variant-B forests disagree (a missing side differs).
WITH cur AS (
  SELECT run_id, passenger_id,
         (-max(struct_pack(t := scored_at, neg := -survived)).neg)::INTEGER AS survived,
         max(scored_at) AS scored_at, count(*) AS copies
  FROM submissions WHERE survived IN (0, 1)
  GROUP BY run_id, passenger_id
),
a AS (SELECT passenger_id, survived AS survived_a FROM cur WHERE run_id = 'run-5d1c3a'),
b AS (SELECT passenger_id, survived AS survived_b FROM cur WHERE run_id = 'run-6a0b40')
SELECT COALESCE(a.passenger_id, b.passenger_id) AS passenger_id, survived_a, survived_b
FROM a FULL OUTER JOIN b ON a.passenger_id = b.passenger_id
WHERE survived_a IS DISTINCT FROM survived_b
