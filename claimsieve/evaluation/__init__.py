"""Rule evaluation and tuning against labels and manual audits."""
