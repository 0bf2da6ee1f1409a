-- Each run's agreement with the cross-run majority label (tie gives 0) over test passengers.
WITH cur AS (
  SELECT run_id, passenger_id, (-max(struct_pack(t := scored_at, neg := -survived)).neg)::INTEGER AS survived
  FROM submissions WHERE survived IN (0, 1)
  GROUP BY run_id, passenger_id
), mine AS (
  SELECT * FROM cur
  WHERE run_id IN (SELECT run_id FROM model_runs) AND passenger_id IN (SELECT passenger_id FROM test_passengers)
), consensus AS (
  SELECT passenger_id, CASE WHEN sum(survived) > count(*) - sum(survived) THEN 1 ELSE 0 END AS consensus
  FROM mine GROUP BY passenger_id
)
SELECT run_id, count(*) AS compared, count(*) FILTER (WHERE survived = consensus) AS agree,
       (count(*) FILTER (WHERE survived = consensus))::DOUBLE / count(*) AS agreement
FROM mine JOIN consensus USING (passenger_id)
GROUP BY run_id
