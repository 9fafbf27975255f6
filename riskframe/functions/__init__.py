"""Column expressions and helpers for running NumPy on Arrow batches."""
