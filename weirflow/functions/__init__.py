"""Column expressions for parsing messages and values, encoding keys and assigning partitions."""
