"""Batch jobs that write reports and maintain tables. Each is safe to rerun after a failure."""
