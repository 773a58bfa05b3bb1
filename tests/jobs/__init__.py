"""End-to-end job tests on sample, edge-case and empty tables."""
