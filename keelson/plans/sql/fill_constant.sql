-- Sentinel fills before banding.
SELECT passenger_id, COALESCE(pclass, -1)::INTEGER AS pclass, COALESCE(sex, 'Unknown') AS sex,
       COALESCE(sibsp + parch, -1)::INTEGER AS sibsp_parch,
       COALESCE(CASE WHEN isnan(fare) THEN NULL ELSE fare END, -0.5) AS fare
FROM train_passengers
