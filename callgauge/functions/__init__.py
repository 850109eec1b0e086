"""Column expressions for business rules, date and time arithmetic, and payload parsing."""
