"""Insurance policy versions, members and families, and data quality issues that affect ID cards."""
