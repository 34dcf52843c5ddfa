"""Batch jobs that read input, compose operators and models, and write the results."""
