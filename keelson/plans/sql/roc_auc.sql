-- AUC of each run's current labels against the held-out outcomes, ties counting half.
WITH cur AS (
  SELECT run_id, passenger_id,
         (-max(struct_pack(t := scored_at, neg := -survived)).neg)::INTEGER AS survived,
         max(scored_at) AS scored_at, count(*) AS copies
  FROM submissions WHERE survived IN (0, 1)
  GROUP BY run_id, passenger_id
), j AS (
  SELECT cur.run_id, cur.survived AS p, o.survived AS y FROM cur JOIN test_outcomes o USING (passenger_id)
), c AS (
  SELECT run_id,
         count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg,
         count(*) FILTER (WHERE y = 1 AND p = 1) AS p1, count(*) FILTER (WHERE y = 1 AND p = 0) AS p0,
         count(*) FILTER (WHERE y = 0 AND p = 1) AS n1, count(*) FILTER (WHERE y = 0 AND p = 0) AS n0
  FROM j GROUP BY run_id
)
SELECT run_id, coalesce(pos, 0) AS positives, coalesce(neg, 0) AS negatives,
       CASE WHEN pos > 0 AND neg > 0 THEN (p1 * n0 + 0.5 * (p1 * n1 + p0 * n0))::DOUBLE / (pos * neg) END AS auc
FROM (SELECT DISTINCT run_id FROM submissions) LEFT JOIN c USING (run_id)
