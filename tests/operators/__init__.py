"""Tests for settlewatch.operators."""
