"""Restartable stream processing: file sources, idempotent sinks and cross-batch state."""
