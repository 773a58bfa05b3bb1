"""Collect JSON messages, validate them against declared schemas and load them with Spark."""

__version__ = "0.2.0"
