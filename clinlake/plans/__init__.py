"""Batch jobs that read data, apply operators and marts, and write the results."""
