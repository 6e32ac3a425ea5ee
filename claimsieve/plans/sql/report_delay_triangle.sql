WITH known AS (
    SELECT DISTINCT claim_id, amount, date_trunc('month', visit_date)::DATE AS visit_month,
           date_diff('month', visit_date, report_date) AS lag_months
    FROM ${usable_claims}
    WHERE amount > 0 AND report_date BETWEEN visit_date AND DATE '2026-06-30'
),
cells AS (
    SELECT visit_month,
           unnest(generate_series(0, date_diff('month', visit_month, DATE '2026-06-30')))
               AS lag_months
    FROM (SELECT DISTINCT visit_month FROM known)
)
SELECT visit_month, lag_months::INTEGER AS lag_months,
       count(claim_id) AS claim_count,
       coalesce(sum(amount), 0) AS reported_amount,
       sum(reported_amount) OVER (PARTITION BY visit_month ORDER BY lag_months) AS cumulative_amount
FROM cells LEFT JOIN known USING (visit_month, lag_months)
GROUP BY visit_month, lag_months
