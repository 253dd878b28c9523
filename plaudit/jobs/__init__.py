"""Batch jobs that read input paths, keep stored tables up to date and are safe to rerun."""
