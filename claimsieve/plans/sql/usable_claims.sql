-- The claims, with `amount` null where the billed amount is null or NaN.
SELECT *, CASE WHEN isfinite(claim_amount) THEN claim_amount END AS amount
FROM claims
