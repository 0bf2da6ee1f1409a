-- Label counts per raw family size; NULL sizes dropped.
SELECT (sibsp + parch)::INTEGER AS sibsp_parch, survived, count(*) AS count
FROM train_passengers WHERE sibsp + parch IS NOT NULL
GROUP BY 1, 2
