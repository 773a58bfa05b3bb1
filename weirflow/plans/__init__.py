"""Batch jobs and reports. Each takes a SparkSession and a directory of captured tables."""
