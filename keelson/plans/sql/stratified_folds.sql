-- Unshuffled stratified five-fold assignment over ascending ids.
WITH t AS (SELECT passenger_id, survived FROM train_passengers),
cls AS (
  SELECT survived, count(*) AS n, min(passenger_id) AS first_id FROM t GROUP BY survived
),
cls2 AS (
  SELECT survived, n, COALESCE(sum(n) OVER (ORDER BY first_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
  FROM cls
),
sizes AS (
  SELECT survived, f, n // 5 + CASE WHEN ((f - o) % 5 + 5) % 5 < n % 5 THEN 1 ELSE 0 END AS sz
  FROM cls2, range(5) r(f)
),
bounds AS (
  SELECT survived, f, sum(sz) OVER (PARTITION BY survived ORDER BY f) - sz AS lo, sum(sz) OVER (PARTITION BY survived ORDER BY f) AS hi
  FROM sizes
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY survived ORDER BY passenger_id) - 1 AS r FROM t)
SELECT ranked.passenger_id, ranked.survived, bounds.f::INTEGER AS fold
FROM ranked JOIN bounds ON ranked.survived = bounds.survived AND ranked.r >= bounds.lo AND ranked.r < bounds.hi
