"""Tests for settlewatch.functions."""
