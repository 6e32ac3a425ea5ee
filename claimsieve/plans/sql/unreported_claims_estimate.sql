WITH triangle AS ${report_delay_triangle},
steps AS (
    SELECT this.lag_months,
           coalesce(sum(next.cumulative_amount) / nullif(sum(this.cumulative_amount), 0), 1) AS step
    FROM triangle AS this
    JOIN triangle AS next
      ON next.visit_month = this.visit_month AND next.lag_months = this.lag_months + 1
    GROUP BY this.lag_months
),
latest AS (
    SELECT visit_month, max(lag_months) AS age, max(cumulative_amount) AS reported_amount
    FROM triangle
    GROUP BY visit_month
)
SELECT visit_month, reported_amount,
       coalesce(product(step), 1) AS development_factor,
       reported_amount * development_factor AS ultimate_amount,
       ultimate_amount - reported_amount AS unreported_amount
FROM latest LEFT JOIN steps ON lag_months >= age
GROUP BY visit_month, reported_amount
