-- The scored claims, with the usable `amount` beside the billed one.
WITH flags AS (
    SELECT c.*,
           z_score AS provider_z_score,
           coalesce(z_score > 2.5, false) AS flagged_provider,
           upper_bound,
           lower_bound,
           coalesce(amount NOT BETWEEN lower_bound AND upper_bound, false) AS flagged_amount,
           coalesce(patient_id IN (SELECT patient_id FROM ${burst_intervals}), false)
               AS flagged_frequency
    FROM ${usable_claims} AS c
    LEFT JOIN ${provider_zscores} USING (provider_id)
    LEFT JOIN ${category_fences} USING (diagnosis_category)
)
SELECT *,
       coalesce(nullif(concat_ws('; ',
           CASE WHEN flagged_provider
                THEN 'Provider outlier (biaya rata-rata jauh di atas normal)' END,
           CASE WHEN flagged_amount
                THEN 'Nominal klaim jauh di luar wajar untuk kategori diagnosis' END,
           CASE WHEN flagged_frequency
                THEN 'Frekuensi klaim pasien mencurigakan (potential doctor shopping)' END
       ), ''), '-') AS flag_reasons,
       flagged_provider OR flagged_amount OR flagged_frequency AS is_flagged
FROM flags
