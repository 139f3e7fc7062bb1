"""Batch jobs that apply operators to stored tables and write the results. All are safe to rerun."""
