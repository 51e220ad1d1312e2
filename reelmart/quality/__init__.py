"""Data quality checks for key, range and foreign key constraints that Spark does not enforce."""
