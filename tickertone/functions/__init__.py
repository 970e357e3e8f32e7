"""Column expressions and small per-batch helpers that run on executors."""
