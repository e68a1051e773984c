"""Forecasting, prediction and clustering models trained on the change feed."""
