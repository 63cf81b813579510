"""Stateful queries that carry state across micro-batches or runs."""
