"""Tests for message logs, warehouses, keyed tables and shared storage."""
