-- Per-run upload checks against the test manifest.
WITH t AS (SELECT DISTINCT passenger_id FROM test_passengers),
s AS (
  SELECT s.*, COALESCE(survived IN (0, 1), false) AS ok, (s.passenger_id IN (SELECT passenger_id FROM t)) AS known
  FROM submissions s
),
per_run AS (
  SELECT run_id, count(*) AS "rows", count(*) FILTER (WHERE NOT ok) AS invalid_label,
         count(*) FILTER (WHERE NOT known) AS unknown_id
  FROM s GROUP BY run_id
),
d AS (SELECT run_id, count(*) AS distinct_rows FROM (SELECT DISTINCT run_id, passenger_id, survived, scored_at FROM s) GROUP BY run_id),
p AS (
  SELECT run_id, count(*) AS covered, count(*) FILTER (WHERE lo <> hi) AS conflicting_ids
  FROM (SELECT run_id, passenger_id, min(survived) AS lo, max(survived) AS hi FROM s WHERE ok AND known GROUP BY ALL)
  GROUP BY run_id
),
n AS (SELECT count(*) AS n_test FROM t)
SELECT r.run_id, COALESCE("rows", 0) AS "rows", COALESCE(invalid_label, 0) AS invalid_label,
       COALESCE(unknown_id, 0) AS unknown_id, COALESCE("rows", 0) - COALESCE(distinct_rows, 0) AS exact_repeats,
       COALESCE(conflicting_ids, 0) AS conflicting_ids, COALESCE(covered, 0) AS covered,
       n_test - COALESCE(covered, 0) AS missing,
       (n_test - COALESCE(covered, 0) = 0 AND COALESCE(conflicting_ids, 0) = 0) AS complete
FROM model_runs r LEFT JOIN per_run USING (run_id) LEFT JOIN d USING (run_id) LEFT JOIN p USING (run_id) CROSS JOIN n
