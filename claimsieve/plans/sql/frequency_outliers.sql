SELECT *,
       coalesce(patient_id IN (SELECT patient_id FROM ${burst_intervals}), false)
           AS flagged_frequency
FROM claims
