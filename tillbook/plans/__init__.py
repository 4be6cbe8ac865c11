"""Batch jobs that read from and write to directories and are safe to rerun after a failure."""
