"""Machine learning models trained on the log and the stored events."""
