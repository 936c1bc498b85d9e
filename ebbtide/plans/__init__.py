"""Batch jobs. Each reads from input paths, composes operators, writes its output and is safe to rerun."""
