-- Upload rows before and after the first hour of each run.
SELECT r.run_id,
       count(s.run_id) FILTER (WHERE s.scored_at < r.started_at + INTERVAL 1 HOUR) AS on_time,
       count(s.run_id) FILTER (WHERE s.scored_at >= r.started_at + INTERVAL 1 HOUR) AS late,
       max(s.scored_at) AS latest
FROM model_runs r LEFT JOIN submissions s USING (run_id)
GROUP BY r.run_id
