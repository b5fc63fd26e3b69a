"""Preprocessing, the four classifiers, hyperparameter tuning, and bundles for saving fitted models."""
