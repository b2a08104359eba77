"""Batch jobs that run operators, write to a caller-specified location, and report results."""
