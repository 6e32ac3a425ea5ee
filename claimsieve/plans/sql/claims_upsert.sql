WITH stored AS (SELECT DISTINCT * FROM claims),
deciding AS (
    SELECT * FROM claim_changes
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id FROM stored ANTI JOIN deciding USING (claim_id)
UNION ALL BY NAME
SELECT deciding.* EXCLUDE (change_id, changed_at, change_type), is_injected_fraud,
       change_id AS last_change_id
FROM deciding LEFT JOIN stored USING (claim_id)
WHERE change_type <> 'void'
