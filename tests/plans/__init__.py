"""Tests for settlewatch.plans."""
