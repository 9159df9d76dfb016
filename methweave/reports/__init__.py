"""Audits, quality reports, accuracy evaluations and cohort analyses."""
