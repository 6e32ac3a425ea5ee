SELECT c.* EXCLUDE (amount), upper_bound, lower_bound,
       coalesce(amount NOT BETWEEN lower_bound AND upper_bound, false) AS flagged_amount
FROM ${usable_claims} AS c LEFT JOIN ${category_fences} USING (diagnosis_category)
