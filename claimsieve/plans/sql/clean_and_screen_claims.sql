-- DuckDB has no compatibility decomposition, so this leaves out ligatures and full-width letters.
WITH spellings AS (
    SELECT diagnosis_category AS spelling,
           lower(regexp_replace(strip_accents(spelling), '[\s\x0B\x85\pZ]', '', 'g')) AS key
    FROM (SELECT diagnosis_category FROM claims UNION SELECT diagnosis_category FROM category_costs)
),
repairs AS (
    SELECT own.spelling,
           first(listed.spelling ORDER BY listed.spelling <> own.spelling, listed.spelling) AS name
    FROM spellings AS own JOIN spellings AS listed USING (key)
    WHERE listed.spelling IN (SELECT diagnosis_category FROM category_costs)
    GROUP BY own.spelling
),
earlier AS (SELECT DISTINCT claim_id, is_flagged AS flagged_before FROM ${scored_claims}),
sifted AS (
    SELECT single.* REPLACE (coalesce(name, single.diagnosis_category) AS diagnosis_category),
           CASE WHEN patient_id IS NULL OR provider_id IS NULL OR single.diagnosis_category IS NULL
                THEN 'missing_key'
                WHEN name IS NULL THEN 'unknown_category'
                WHEN claim_amount IS NULL OR isnan(claim_amount) THEN 'missing_amount'
                WHEN visit_date IS NULL THEN 'missing_visit'
           END AS hold_reason
    FROM (SELECT DISTINCT * FROM claims) AS single
    LEFT JOIN repairs ON spelling = single.diagnosis_category
),
later AS (
    WITH claims AS (SELECT * EXCLUDE (hold_reason) FROM sifted WHERE hold_reason IS NULL)
    SELECT claim_id, is_flagged, flag_reasons FROM ${scored_claims}
)
SELECT claim_id, diagnosis_category, hold_reason, flagged_before, is_flagged, flag_reasons
FROM sifted JOIN earlier USING (claim_id) LEFT JOIN later USING (claim_id)
