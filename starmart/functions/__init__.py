"""Column expressions and DataFrame helpers shared across jobs."""
