"""Data quality reports: audits, timeliness and cross-source reconciliation."""
