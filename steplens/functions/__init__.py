"""Column expressions for timestamp arithmetic, labels and per-document metrics."""
