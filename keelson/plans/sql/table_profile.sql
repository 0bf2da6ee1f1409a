-- Type and present-value count per column of the training table.
WITH c AS (
  SELECT count(*) AS n, count(passenger_id) AS c1, count(survived) AS c2, count(pclass) AS c3, count(name) AS c4,
         count(sex) AS c5, count(age) FILTER (WHERE NOT isnan(age)) AS c6, count(sibsp) AS c7, count(parch) AS c8,
         count(ticket) AS c9, count(fare) FILTER (WHERE NOT isnan(fare)) AS c10, count(cabin) AS c11, count(embarked) AS c12
  FROM train_passengers
)
SELECT * FROM (
  SELECT 1 AS position, 'passenger_id' AS column_name, 'bigint' AS data_type, c1 AS non_null, n AS "rows" FROM c UNION ALL
  SELECT 2, 'survived', 'int', c2, n FROM c UNION ALL
  SELECT 3, 'pclass', 'int', c3, n FROM c UNION ALL
  SELECT 4, 'name', 'string', c4, n FROM c UNION ALL
  SELECT 5, 'sex', 'string', c5, n FROM c UNION ALL
  SELECT 6, 'age', 'double', c6, n FROM c UNION ALL
  SELECT 7, 'sibsp', 'int', c7, n FROM c UNION ALL
  SELECT 8, 'parch', 'int', c8, n FROM c UNION ALL
  SELECT 9, 'ticket', 'string', c9, n FROM c UNION ALL
  SELECT 10, 'fare', 'double', c10, n FROM c UNION ALL
  SELECT 11, 'cabin', 'string', c11, n FROM c UNION ALL
  SELECT 12, 'embarked', 'string', c12, n FROM c
)
