"""Data quality checks and profiling to detect issues and trace them to their source."""
