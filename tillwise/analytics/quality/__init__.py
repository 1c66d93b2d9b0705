"""Data quality checks for issues that would silently distort reports."""
