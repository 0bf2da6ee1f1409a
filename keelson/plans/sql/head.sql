-- The five training rows with the smallest ids.
SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare, cabin, embarked FROM train_passengers ORDER BY passenger_id LIMIT 5
