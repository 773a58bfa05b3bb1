"""Shared test helpers: row builders, captures and pure Python reference implementations of the jobs."""
