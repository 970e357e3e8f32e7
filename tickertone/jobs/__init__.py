"""Batch jobs that compose operators and write their output to stores. Every job is safe to rerun."""
