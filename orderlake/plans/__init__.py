"""Batch jobs that connect operators to sources and sinks. Each is safe to interrupt and rerun."""
