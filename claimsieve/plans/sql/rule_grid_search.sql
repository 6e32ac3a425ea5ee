WITH grid AS (
    SELECT [2.0, 2.5, 3.0][n % 3 + 1]::DOUBLE AS z_threshold,
           [1.5, 2.0, 3.0][n // 3 % 3 + 1]::DOUBLE AS iqr_multiplier,
           [4, 5, 6][n // 9 % 3 + 1] AS min_claims,
           [15, 30][n // 27 + 1] AS window_days
    FROM range(54) AS numbers(n)
),
verdicts AS (
    SELECT grid.*, is_injected_fraud AS fraud, visit_date >= DATE '2026-01-01' AS late,
           coalesce(z_score > z_threshold
                    OR amount < q1 - iqr_multiplier * (q3 - q1)
                    OR amount > q3 + iqr_multiplier * (q3 - q1)
                    OR spans[min_claims] <= window_days, false) AS flag,
           2 * (flag AND fraud)::INTEGER AS agreed,
           flag::INTEGER + fraud::INTEGER AS marked
    FROM grid LEFT JOIN ${rule_measures} ON true
)
SELECT z_threshold, iqr_multiplier, min_claims, window_days,
       coalesce(sum(agreed) FILTER (NOT late) / nullif(sum(marked) FILTER (NOT late), 0), 0)
           AS tune_f1,
       coalesce(sum(agreed) FILTER (late) / nullif(sum(marked) FILTER (late), 0), 0) AS holdout_f1,
       row_number() OVER (ORDER BY tune_f1 DESC, z_threshold, iqr_multiplier, min_claims,
                                   window_days) = 1 AS chosen
FROM verdicts
GROUP BY z_threshold, iqr_multiplier, min_claims, window_days
