"""Forecasts for a day's upcoming games."""
