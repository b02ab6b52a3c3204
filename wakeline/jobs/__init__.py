"""Batch jobs that load, merge or export stored tables. Each is safe to rerun after an interruption."""
