WITH original AS (SELECT DISTINCT * FROM claims),
merged AS ${claims_upsert},
earlier AS (WITH claims AS (FROM original) FROM ${fired_rules}),
later AS (WITH claims AS (FROM merged) FROM ${fired_rules})
SELECT claim_id,
       coalesce(earlier.rules, '-') AS rules_before,
       coalesce(later.rules, '-') AS rules_after,
       CASE WHEN rules_before = '-' THEN 'raised'
            WHEN rules_after = '-' THEN 'cleared'
            ELSE 'altered' END AS movement,
       claim_id IN (SELECT claim_id FROM claim_changes) AS touched
FROM earlier FULL JOIN later USING (claim_id)
WHERE rules_before <> rules_after
