-- Travel party of every passenger, and the labels of its members in other folds.
WITH folds AS (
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
), people AS (
  SELECT passenger_id, 'train' AS part, ticket, survived, fold FROM train_passengers JOIN folds USING (passenger_id, survived)
  UNION ALL SELECT passenger_id, 'test', ticket, NULL, NULL FROM test_passengers
), pairs AS (
  SELECT a.passenger_id, a.part, b.part = 'train' AND (a.part = 'test' OR a.fold <> b.fold) AS usable, b.survived
  FROM people a JOIN people b
    ON (a.ticket = b.ticket AND a.ticket <> '') OR (a.passenger_id = b.passenger_id AND a.part = b.part AND COALESCE(a.ticket, '') = '')
)
SELECT passenger_id, part, count(*) AS party_size,
       CASE WHEN count(*) = 1 THEN 0 ELSE count(*) FILTER (usable) END AS known,
       CASE WHEN count(*) = 1 THEN 0 ELSE count(*) FILTER (usable AND survived = 1) END AS known_survived,
       CASE WHEN count(*) > 1 AND count(*) FILTER (usable) > 0
            THEN count(*) FILTER (usable AND survived = 1) / count(*) FILTER (usable) END AS known_rate
FROM pairs GROUP BY passenger_id, part
