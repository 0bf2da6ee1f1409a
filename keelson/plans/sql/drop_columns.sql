-- Columns the models use, plus the key and label.
SELECT passenger_id, survived, pclass, sex, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM train_passengers
