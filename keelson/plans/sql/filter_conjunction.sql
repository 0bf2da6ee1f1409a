-- Third-class women (exactly 'female') who paid more than 24.
SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare, cabin, embarked FROM train_passengers WHERE pclass = 3 AND sex = 'female' AND NOT isnan(fare) AND fare > 24
