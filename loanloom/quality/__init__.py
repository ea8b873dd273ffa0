"""Data quality reports on raw inputs, cleaning results and mart tables."""
