"""Ingestion of JSON files from a landing bucket into declared tables."""
