WITH as_claims AS (
    SELECT event_id, user_id AS provider_id, event_type AS diagnosis_category,
           value AS claim_amount, NULL::VARCHAR AS patient_id, NULL::DATE AS visit_date
    FROM events
),
bursts AS (
    SELECT user_id
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY lead(ts, 11) OVER (PARTITION BY user_id ORDER BY ts) < ts + INTERVAL 48 HOURS
),
flags AS (
    WITH claims AS (FROM as_claims)
    SELECT event_id, provider_id AS user_id, provider_z_score AS user_z_score,
           flagged_provider AS flagged_user, flagged_amount AS flagged_value,
           coalesce(provider_id IN (FROM bursts), false) AS flagged_frequency
    FROM ${scored_claims}
)
SELECT *, flagged_user OR flagged_value OR flagged_frequency AS is_flagged FROM flags
