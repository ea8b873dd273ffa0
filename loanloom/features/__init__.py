"""Analyses of the feature store: labels, coverage, distributions and drift."""
