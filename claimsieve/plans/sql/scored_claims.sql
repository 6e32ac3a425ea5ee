SELECT * EXCLUDE (amount) FROM ${scored_amounts}
