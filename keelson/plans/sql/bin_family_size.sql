-- Filled family size and its band.
WITH f AS (SELECT passenger_id, COALESCE(sibsp + parch, -1)::INTEGER AS fm FROM train_passengers)
SELECT passenger_id, fm AS family,
       CASE WHEN fm >= -1 AND fm < -0.1 THEN 'Unknown' WHEN fm >= -0.1 AND fm < 0.1 THEN '0'
            WHEN fm >= 0.1 AND fm < 4 THEN '4_below' WHEN fm >= 4 AND fm < 50 THEN '4_above' END AS family_band
FROM f
