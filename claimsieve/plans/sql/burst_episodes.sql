WITH intervals AS (
    SELECT *,
           coalesce(first_day > lag(last_day) OVER (PARTITION BY patient_id
                                                    ORDER BY first_day, last_day), true) AS opens
    FROM (SELECT DISTINCT * FROM ${burst_intervals})
),
episodes AS (
    SELECT patient_id, min(first_day) AS episode_start, max(last_day) AS episode_end
    FROM (
        SELECT *, sum(opens::INTEGER) OVER (PARTITION BY patient_id
                                            ORDER BY first_day, last_day) AS episode
        FROM intervals
    )
    GROUP BY patient_id, episode
)
SELECT patient_id, episode_start, episode_end,
       count(*) AS claim_count,
       count(DISTINCT provider_id) AS provider_count,
       coalesce(sum(amount), 0) AS total_amount
FROM episodes JOIN ${usable_claims} USING (patient_id)
WHERE visit_date BETWEEN episode_start AND episode_end
GROUP BY ALL
