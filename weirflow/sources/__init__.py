"""Data sources: Kafka, a file-backed log and folders of captured tables."""
