"""Bike trip jobs: warehouse tables and reports."""
