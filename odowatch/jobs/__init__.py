"""Batch jobs that write reports and tables. Each is safe to rerun after an interruption."""
