"""Cohort selection, labelling and dataset splits."""
