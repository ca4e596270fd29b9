"""Profiling, validating and repairing salary data."""
