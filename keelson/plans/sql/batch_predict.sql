-- Test labels from naive Bayes refitted on every training row with the search winner.
WITH raw AS (
  SELECT passenger_id, survived, pclass, name, sex,
         CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare0,
         sibsp + parch AS fam
  FROM train_passengers
), feat AS (
  SELECT passenger_id, survived,
         COALESCE(pclass, -1) AS pclass,
         COALESCE(sex, 'Unknown') AS sex,
         CASE WHEN COALESCE(fare0, -0.5) >= -1 AND COALESCE(fare0, -0.5) < 0 THEN 'Unknown'
              WHEN COALESCE(fare0, -0.5) >= 0 AND COALESCE(fare0, -0.5) < 10.5 THEN '10.5_below'
              WHEN COALESCE(fare0, -0.5) >= 10.5 AND COALESCE(fare0, -0.5) < 75 THEN '10.5_to_75'
              WHEN COALESCE(fare0, -0.5) >= 75 AND COALESCE(fare0, -0.5) < 1500 THEN '75_above' END AS fare,
         CASE WHEN COALESCE(fam, -1) >= -1 AND COALESCE(fam, -1) < -0.1 THEN 'Unknown'
              WHEN COALESCE(fam, -1) >= -0.1 AND COALESCE(fam, -1) < 0.1 THEN '0'
              WHEN COALESCE(fam, -1) >= 0.1 AND COALESCE(fam, -1) < 4 THEN '4_below'
              WHEN COALESCE(fam, -1) >= 4 AND COALESCE(fam, -1) < 50 THEN '4_above' END AS sibsp_parch,
         CASE WHEN contains(name, 'Master') THEN 'Yes' ELSE 'No' END AS name_master,
         CASE WHEN pclass = 3 AND sex = 'female' AND fare0 > 24 THEN 'Yes' ELSE 'No' END AS fem_hfare_pcl3
  FROM raw
), traw AS (
  SELECT passenger_id, NULL::INTEGER AS survived, pclass, name, sex,
         CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare0,
         sibsp + parch AS fam
  FROM test_passengers
), tfeat AS (
  SELECT passenger_id, survived,
         COALESCE(pclass, -1) AS pclass,
         COALESCE(sex, 'Unknown') AS sex,
         CASE WHEN COALESCE(fare0, -0.5) >= -1 AND COALESCE(fare0, -0.5) < 0 THEN 'Unknown'
              WHEN COALESCE(fare0, -0.5) >= 0 AND COALESCE(fare0, -0.5) < 10.5 THEN '10.5_below'
              WHEN COALESCE(fare0, -0.5) >= 10.5 AND COALESCE(fare0, -0.5) < 75 THEN '10.5_to_75'
              WHEN COALESCE(fare0, -0.5) >= 75 AND COALESCE(fare0, -0.5) < 1500 THEN '75_above' END AS fare,
         CASE WHEN COALESCE(fam, -1) >= -1 AND COALESCE(fam, -1) < -0.1 THEN 'Unknown'
              WHEN COALESCE(fam, -1) >= -0.1 AND COALESCE(fam, -1) < 0.1 THEN '0'
              WHEN COALESCE(fam, -1) >= 0.1 AND COALESCE(fam, -1) < 4 THEN '4_below'
              WHEN COALESCE(fam, -1) >= 4 AND COALESCE(fam, -1) < 50 THEN '4_above' END AS sibsp_parch,
         CASE WHEN contains(name, 'Master') THEN 'Yes' ELSE 'No' END AS name_master,
         CASE WHEN pclass = 3 AND sex = 'female' AND fare0 > 24 THEN 'Yes' ELSE 'No' END AS fem_hfare_pcl3
  FROM traw
), dict AS (
  SELECT (row_number() OVER (ORDER BY fo, num, level) - 1)::INTEGER AS position, feature, level,
         feature || '_' || level AS column_name
  FROM (
    SELECT DISTINCT 'pclass' AS feature, 0 AS fo, pclass::VARCHAR AS level, pclass AS num FROM feat
    UNION SELECT DISTINCT 'sex', 1, sex, NULL FROM feat WHERE sex IS NOT NULL
    UNION SELECT DISTINCT 'fare', 2, fare, NULL FROM feat WHERE fare IS NOT NULL
    UNION SELECT DISTINCT 'sibsp_parch', 3, sibsp_parch, NULL FROM feat WHERE sibsp_parch IS NOT NULL
    UNION SELECT DISTINCT 'name_master', 4, name_master, NULL FROM feat
    UNION SELECT DISTINCT 'fem_hfare_pcl3', 5, fem_hfare_pcl3, NULL FROM feat
  )
),
ft AS (SELECT passenger_id, survived FROM train_passengers),
cls AS (
  SELECT survived, count(*) AS n, min(passenger_id) AS first_id FROM ft GROUP BY survived
),
cls2 AS (
  SELECT survived, n, COALESCE(sum(n) OVER (ORDER BY first_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
  FROM cls
),
sizes AS (
  SELECT survived, f, n // 5 + CASE WHEN ((f - o) % 5 + 5) % 5 < n % 5 THEN 1 ELSE 0 END AS sz
  FROM cls2, range(5) r(f)
),
bounds AS (
  SELECT survived, f, sum(sz) OVER (PARTITION BY survived ORDER BY f) - sz AS lo, sum(sz) OVER (PARTITION BY survived ORDER BY f) AS hi
  FROM sizes
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY survived ORDER BY passenger_id) - 1 AS r FROM ft),
folds AS (
  SELECT ranked.passenger_id, bounds.f::INTEGER AS fold
  FROM ranked JOIN bounds ON ranked.survived = bounds.survived AND ranked.r >= bounds.lo AND ranked.r < bounds.hi
),
enc AS (
  SELECT f.passenger_id, f.survived, folds.fold, d.position, CASE WHEN (d.feature = 'pclass' AND f.pclass::VARCHAR = d.level) OR (d.feature = 'sex' AND f.sex = d.level)
                  OR (d.feature = 'fare' AND f.fare = d.level) OR (d.feature = 'sibsp_parch' AND f.sibsp_parch = d.level)
                  OR (d.feature = 'name_master' AND f.name_master = d.level)
                  OR (d.feature = 'fem_hfare_pcl3' AND f.fem_hfare_pcl3 = d.level) THEN 1.0 ELSE 0.0 END AS v
  FROM feat f JOIN folds USING (passenger_id) CROSS JOIN dict d
),
tenc AS (
  SELECT f.passenger_id, d.position, CASE WHEN (d.feature = 'pclass' AND f.pclass::VARCHAR = d.level) OR (d.feature = 'sex' AND f.sex = d.level)
                  OR (d.feature = 'fare' AND f.fare = d.level) OR (d.feature = 'sibsp_parch' AND f.sibsp_parch = d.level)
                  OR (d.feature = 'name_master' AND f.name_master = d.level)
                  OR (d.feature = 'fem_hfare_pcl3' AND f.fem_hfare_pcl3 = d.level) THEN 1.0 ELSE 0.0 END AS v
  FROM tfeat f CROSS JOIN dict d
),
width AS (SELECT count(*)::DOUBLE AS d FROM dict),
rowsf AS (SELECT DISTINCT passenger_id, survived, fold FROM enc),
alphas AS (
  SELECT DISTINCT unnest(choices)::DOUBLE AS alpha FROM param_grid WHERE space = 'multinomial_nb' AND param = 'alpha'
),
fold_ids AS (SELECT * FROM range(5) r(k)),
-- per held-out fold k (and k = -1 for a fit on every row): class counts and feature sums of the other rows
cnt AS (
  SELECT k, survived AS c, count(*)::DOUBLE AS n FROM rowsf, (SELECT k FROM fold_ids UNION ALL SELECT -1) ks
  WHERE fold <> k GROUP BY k, survived
),
sums AS (
  SELECT k, survived AS c, position, sum(v) AS s FROM enc, (SELECT k FROM fold_ids UNION ALL SELECT -1) ks
  WHERE fold <> k GROUP BY k, survived, position
),
stot AS (SELECT k, c, sum(s) AS st FROM sums GROUP BY k, c),
prior AS (SELECT k, c, ln(n / sum(n) OVER (PARTITION BY k)) AS lp FROM cnt),
theta AS (
  SELECT alphas.alpha, sums.k, sums.c, sums.position, ln((sums.s + alphas.alpha) / (stot.st + alphas.alpha * width.d)) AS lt
  FROM sums JOIN stot USING (k, c) CROSS JOIN alphas CROSS JOIN width
),
held AS (
  SELECT enc.passenger_id, enc.survived, enc.fold, theta.alpha, theta.c, sum(enc.v * theta.lt) AS dotp
  FROM enc JOIN theta ON theta.position = enc.position AND theta.k = enc.fold
  GROUP BY enc.passenger_id, enc.survived, enc.fold, theta.alpha, theta.c
), held_pred AS (
  SELECT passenger_id, survived, fold, alpha,
         CASE WHEN max(CASE WHEN held.c = 1 THEN lp + dotp END) > max(CASE WHEN held.c = 0 THEN lp + dotp END) THEN 1 ELSE 0 END AS pred
  FROM held JOIN prior ON prior.c = held.c AND prior.k = held.fold
  GROUP BY passenger_id, survived, fold, alpha
), fold_acc AS (
  SELECT alpha, fold, count(*) AS n, count(*) FILTER (WHERE pred = survived) AS correct,
         (count(*) FILTER (WHERE pred = survived))::DOUBLE / count(*) AS acc
  FROM held_pred GROUP BY alpha, fold
), summary AS (
  SELECT alpha, avg(acc) AS mean_score, stddev_pop(acc) AS std_score,
         max(CASE WHEN fold = 0 THEN acc END) AS score_0, max(CASE WHEN fold = 1 THEN acc END) AS score_1,
         max(CASE WHEN fold = 2 THEN acc END) AS score_2, max(CASE WHEN fold = 3 THEN acc END) AS score_3,
         max(CASE WHEN fold = 4 THEN acc END) AS score_4
  FROM fold_acc GROUP BY alpha
), ranked_c AS (
  SELECT (row_number() OVER (ORDER BY alpha) - 1)::INTEGER AS candidate_id, *,
         (1 + (SELECT count(*) FROM summary o WHERE round(o.mean_score, 10) > round(summary.mean_score, 10)))::INTEGER AS rank
  FROM summary
), best AS (
  SELECT * FROM ranked_c ORDER BY round(mean_score, 10) DESC, alpha LIMIT 1
),
scored AS (
  SELECT tenc.passenger_id, theta.c, sum(tenc.v * theta.lt) AS dotp
  FROM tenc JOIN theta ON theta.position = tenc.position AND theta.k = -1 AND theta.alpha = (SELECT alpha FROM best)
  GROUP BY tenc.passenger_id, theta.c
)
SELECT passenger_id,
       CASE WHEN max(CASE WHEN scored.c = 1 THEN lp + dotp END) > max(CASE WHEN scored.c = 0 THEN lp + dotp END) THEN 1 ELSE 0 END AS survived
FROM scored JOIN prior ON prior.c = scored.c AND prior.k = -1
GROUP BY passenger_id
