"""Declarative data quality checks and audits for the loaded tables."""
