"""Queries that build the bronze, silver and gold tables, individually or as end-to-end jobs."""
