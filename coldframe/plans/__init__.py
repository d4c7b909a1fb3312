"""Batch jobs that read tables from a store, apply operators and commit the results."""
