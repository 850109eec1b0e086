"""Data quality checks on reports and the effect of each metric's exclusion rules."""
