"""Queries that compute run metrics and detect anomalous runs."""
