-- Weight n / (2 n_c) per training row.
SELECT passenger_id, survived,
       (count(*) OVER ())::DOUBLE / (2 * count(*) OVER (PARTITION BY survived)) AS weight
FROM train_passengers
