"""Tests for settlewatch.streaming."""
