-- One settled label per (run, passenger): latest time wins, then the smaller label.
WITH cur AS (
  SELECT run_id, passenger_id,
         (-max(struct_pack(t := scored_at, neg := -survived)).neg)::INTEGER AS survived,
         max(scored_at) AS scored_at, count(*) AS copies
  FROM submissions WHERE survived IN (0, 1)
  GROUP BY run_id, passenger_id
)
SELECT run_id, passenger_id, survived, scored_at, copies FROM cur
