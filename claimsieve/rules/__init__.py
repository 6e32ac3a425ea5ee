"""The three screening rules: provider, amount and frequency."""
