-- 'Yes' when the name contains the literal text 'Master'.
SELECT passenger_id, CASE WHEN contains(name, 'Master') THEN 'Yes' ELSE 'No' END AS name_master FROM train_passengers
