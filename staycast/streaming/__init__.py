"""Structured Streaming jobs that incrementally update features, predictions and metrics.

Each job stores its output tables and checkpoint in one directory. When restarted on that directory, it resumes without
losing or duplicating rows, and its tables converge to the batch result regardless of arrival order.
"""
