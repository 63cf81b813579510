"""Queries that report on reconciliation results and input data quality."""
