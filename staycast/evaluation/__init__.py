"""Metrics and reports for prediction tables, grouped over any number of models, splits or units."""
