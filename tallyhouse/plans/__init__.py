"""Batch jobs that combine sources, operators and sinks. They are safe to interrupt and rerun."""
