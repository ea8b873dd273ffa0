"""Ingestion of ad hoc branch CSV files with varying schemas and header names."""
