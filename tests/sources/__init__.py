"""Tests for settlewatch.sources."""
