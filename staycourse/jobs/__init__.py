"""Idempotent batch jobs that write tables, models and reports."""
