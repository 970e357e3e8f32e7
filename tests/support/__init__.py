"""Test helpers: small datasets, pure-Python reference implementations of the jobs, and assertions."""
