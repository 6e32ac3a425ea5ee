WITH failures AS (
    SELECT count(*) AS all_rows,
           count(*) - count(DISTINCT claim_id) AS repeated_row,
           count(*) FILTER (patient_id IS NULL OR provider_id IS NULL OR diagnosis_category IS NULL)
               AS missing_key,
           count(*) FILTER (amount IS NULL) AS missing_amount,
           count(*) FILTER (visit_date IS NULL) AS missing_visit,
           count(*) FILTER (amount < 50000) AS low_amount,
           count(*) FILTER (amount % 1000 <> 0) AS unrounded_amount,
           count(*) FILTER (c.age NOT BETWEEN 0 AND 70) AS bad_age,
           count(*) FILTER (c.gender NOT IN ('M', 'F')) AS bad_gender,
           count(*) FILTER (report_date < visit_date) AS early_report,
           count(patient_id) FILTER (m.patient_id IS NULL) AS unknown_patient,
           count(provider_id) FILTER (provider_id NOT IN (SELECT provider_id FROM providers))
               AS unknown_provider,
           count(c.employer_id) FILTER (c.employer_id NOT IN (SELECT employer_id FROM employers))
               AS unknown_employer,
           count(diagnosis_category)
               FILTER (diagnosis_category NOT IN (SELECT diagnosis_category FROM category_costs))
               AS unknown_category,
           count(*)
               FILTER (c.employer_id <> m.employer_id OR c.age <> m.age OR c.gender <> m.gender)
               AS member_mismatch
    FROM ${usable_claims} AS c LEFT JOIN members AS m USING (patient_id)
)
SELECT check_name, failed_rows, coalesce(failed_rows / nullif(all_rows, 0), 0) AS failed_share
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME check_name VALUE failed_rows)
