"""Household energy readings: cleaning, loading, profiling and forecasting."""
