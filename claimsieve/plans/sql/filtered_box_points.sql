-- The dashboard's outlying points, per saved filter.
SELECT claim_id, filter_id, diagnosis_category, flagged_amount, claim_amount,
       CASE WHEN amount > whisker_high THEN 'high' ELSE 'low' END AS side
FROM ${selected_claims}
JOIN ${amount_box_stats} USING (filter_id, diagnosis_category, flagged_amount)
WHERE amount NOT BETWEEN whisker_low AND whisker_high
