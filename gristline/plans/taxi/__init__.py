"""Taxi jobs: profiling, data contracts, drift detection and feature engineering."""
