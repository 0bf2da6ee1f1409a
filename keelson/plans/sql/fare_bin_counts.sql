-- Test rows per mean-recipe fare band, every declared band shown.
WITH t AS (SELECT CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare0 FROM test_passengers),
m AS (SELECT avg(fare0) AS m FROM t),
f AS (SELECT COALESCE(fare0, m) AS ff FROM t, m),
b AS (SELECT CASE WHEN ff >= 0 AND ff < 10.5 THEN '10.5_below' WHEN ff >= 10.5 AND ff < 75 THEN '10.5_to_75'
                  WHEN ff >= 75 AND ff < 1500 THEN '75_above' END AS fare FROM f),
levels AS (SELECT * FROM (VALUES ('10.5_below'), ('10.5_to_75'), ('75_above')) v(fare))
SELECT levels.fare, count(b.fare) AS "rows" FROM levels LEFT JOIN b ON levels.fare = b.fare GROUP BY levels.fare
