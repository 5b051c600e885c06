"""Read-only analyses of the registry: cohorts, audits, indicators, statistics and score reports."""
