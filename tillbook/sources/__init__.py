"""Readers for source tables, raw API responses, the paginated API, CSV records and databases."""
