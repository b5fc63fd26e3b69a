"""Forecast ICU length of stay from the first hours of events, using Spark."""

__version__ = "0.1.0"
