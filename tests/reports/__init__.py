"""Tests for settlewatch.reports."""
