"""Data quality checks. Each returns its results as a DataFrame; ``require_`` functions raise on violations."""
