"""Tests for DataFrame operators, using inline test data."""
