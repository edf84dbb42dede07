"""Batch jobs that read inputs, apply operators, and validate and write the results."""
