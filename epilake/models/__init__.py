"""Forecasting, early warning and clustering models trained on the feeds."""
