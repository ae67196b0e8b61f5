"""Scoring service logs: evaluation, calibration, rescoring and monitoring."""
