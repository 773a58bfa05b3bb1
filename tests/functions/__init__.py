"""Unit tests for column expressions."""
