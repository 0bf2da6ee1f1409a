-- Label side of the split.
SELECT passenger_id, survived FROM train_passengers
