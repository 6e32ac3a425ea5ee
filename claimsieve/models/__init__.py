"""Models trained on claims, labels and audits to complement the rule-based checks."""
