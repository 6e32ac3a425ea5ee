SELECT filter_id,
       format('{:,}', claim_count) AS claims_text,
       format('Rp {:,}', round_even(total_amount, 0)::BIGINT) AS total_text,
       format('{:,}', flagged_count) AS flagged_text,
       CASE WHEN claim_count = 0 THEN '0%'
            ELSE format('{:.1f}%', round_even(1000 * flagged_count / claim_count, 0) / 10)
       END AS flagged_pct_text,
       format('Rp {:,}', round_even(flagged_total, 0)::BIGINT) AS flagged_total_text
FROM ${portfolio_kpis}
