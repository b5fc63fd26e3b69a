"""Multiclass gradient-boosted trees, trained from histograms aggregated in Spark.

MLlib's boosted trees only support binary classification and have neither a leaf limit nor an L2 penalty. ``model`` is
the entry point, and ``training`` contains the Spark jobs.
"""
