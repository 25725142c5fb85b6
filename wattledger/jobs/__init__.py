"""Batch jobs that write to a store or a folder. Each is safe to rerun after any interruption."""
