-- Names containing the literal text 'Master'.
SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare, cabin, embarked FROM train_passengers WHERE contains(name, 'Master')
