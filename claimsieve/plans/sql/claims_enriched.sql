SELECT claim_id, claim_amount,
       members.employer_id AS member_employer_id,
       members.age AS member_age,
       members.gender AS member_gender,
       provider_name, provider_kind, mean_cost,
       (amount - mean_cost) / nullif(std_cost, 0) AS tariff_z
FROM ${usable_claims}
LEFT JOIN members USING (patient_id)
LEFT JOIN providers USING (provider_id)
LEFT JOIN category_costs USING (diagnosis_category)
