-- 'Yes' for third-class women (sex exactly 'female') with a fare strictly above 24.
SELECT passenger_id,
       CASE WHEN pclass = 3 AND sex = 'female' AND NOT isnan(fare) AND fare > 24 THEN 'Yes' ELSE 'No' END AS fem_hfare_pcl3
FROM train_passengers
