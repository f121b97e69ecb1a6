"""Idempotent batch jobs that run the operators and write their results."""
