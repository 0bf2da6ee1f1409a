-- Both manifests under one schema, NaN fares as NULL, with the part they came from.
SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket,
       CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare, cabin, embarked, 'train' AS part
FROM train_passengers
UNION ALL
SELECT passenger_id, NULL::INTEGER, pclass, name, sex, age, sibsp, parch, ticket,
       CASE WHEN isnan(fare) THEN NULL ELSE fare END, cabin, embarked, 'test'
FROM test_passengers
