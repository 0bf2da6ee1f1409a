-- Current valid prediction per (run, passenger) without the copy count.
SELECT run_id, passenger_id,
       (-max(struct_pack(t := scored_at, neg := -survived)).neg)::INTEGER AS survived,
       max(scored_at) AS scored_at
FROM submissions WHERE survived IN (0, 1)
GROUP BY run_id, passenger_id
