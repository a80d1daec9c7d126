"""Data quality: checks, quarantine, reconciliation, profiling and feed monitoring."""
