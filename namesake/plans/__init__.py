"""Distributed execution utilities: staging, skew-safe joins, ranking and graph algorithms."""
