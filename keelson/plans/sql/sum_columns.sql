-- Family size aboard per training row.
SELECT passenger_id, (sibsp + parch)::INTEGER AS sibsp_parch FROM train_passengers
