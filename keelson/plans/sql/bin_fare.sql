-- Sentinel-filled fare and its left-closed band.
WITH f AS (SELECT passenger_id, COALESCE(CASE WHEN isnan(fare) THEN NULL ELSE fare END, -0.5) AS ff FROM train_passengers)
SELECT passenger_id, ff AS fare_filled,
       CASE WHEN ff >= -1 AND ff < 0 THEN 'Unknown' WHEN ff >= 0 AND ff < 10.5 THEN '10.5_below'
            WHEN ff >= 10.5 AND ff < 75 THEN '10.5_to_75' WHEN ff >= 75 AND ff < 1500 THEN '75_above' END AS fare_band
FROM f
