"""``DataFrame -> DataFrame`` operators. Column names and thresholds are parameters."""
