"""Data quality checks: validation, load audits, profiling and reconciliation."""
