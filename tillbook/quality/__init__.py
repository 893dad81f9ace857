"""Data quality checks for missing, duplicate, late-arriving and inconsistent data."""
