-- The ten oldest 'Master' rows, NULL ages last, ties by id.
SELECT *, (row_number() OVER (ORDER BY age DESC NULLS LAST, passenger_id))::INTEGER AS position
FROM (SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare, cabin, embarked FROM train_passengers WHERE contains(name, 'Master')
      ORDER BY age DESC NULLS LAST, passenger_id LIMIT 10)
