"""Forecasting, scoring and recommendation models trained on the shop's data."""
