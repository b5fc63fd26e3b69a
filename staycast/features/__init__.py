"""Feature engineering from raw tables to one row per stay, with target leakage checks."""
