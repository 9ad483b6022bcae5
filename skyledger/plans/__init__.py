"""Batch jobs that read tables, apply operators and commit the changes."""
