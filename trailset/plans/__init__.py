"""Batch jobs that take tables and paths, write their results and are safe to rerun after an interruption."""
