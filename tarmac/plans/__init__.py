"""Batch jobs that compose the operators and write tables."""
