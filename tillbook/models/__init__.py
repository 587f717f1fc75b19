"""Forecasting models trained on order history. Each uses only orders dated before its cutoff."""
