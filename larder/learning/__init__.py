"""Forecasting, classification and estimation models trained on Spark."""
