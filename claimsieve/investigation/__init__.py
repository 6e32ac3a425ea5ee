"""Drill-down analyses beyond the three rules, and supporting evidence for their flags."""
