WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY provider_id) AS patients
    FROM (
        SELECT DISTINCT patient_id, provider_id
        FROM claims JOIN (SELECT DISTINCT * FROM ${burst_intervals}) USING (patient_id)
        WHERE visit_date BETWEEN first_day AND last_day
    )
)
SELECT a.provider_id AS provider_a, b.provider_id AS provider_b, count(*) AS shared_patients,
       a.patients AS patients_a, b.patients AS patients_b,
       count(*) / (a.patients + b.patients - count(*)) AS jaccard
FROM links AS a JOIN links AS b ON a.patient_id = b.patient_id AND a.provider_id < b.provider_id
GROUP BY a.provider_id, b.provider_id, a.patients, b.patients
HAVING shared_patients >= 3
