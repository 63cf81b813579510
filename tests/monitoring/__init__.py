"""Tests for settlewatch.monitoring."""
