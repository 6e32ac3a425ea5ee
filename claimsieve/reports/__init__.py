"""Reports on claims: the dashboard panels, worklists, sponsor summaries and data quality."""
