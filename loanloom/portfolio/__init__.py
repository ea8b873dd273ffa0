"""Loan portfolio reports, built on a panel with one row per loan and month."""
