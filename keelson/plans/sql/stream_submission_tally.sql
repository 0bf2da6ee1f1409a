-- Per-run upload tally: rows, valid rows, distinct valid passengers, first and last time.
SELECT run_id, count(*) AS "rows", count(*) FILTER (WHERE survived IN (0, 1)) AS valid,
       count(DISTINCT passenger_id) FILTER (WHERE survived IN (0, 1)) AS passengers,
       min(scored_at) AS first_at, max(scored_at) AS last_at
FROM submissions GROUP BY run_id
