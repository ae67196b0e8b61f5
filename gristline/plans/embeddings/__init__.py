"""Labelled embedding jobs: training batches and feature ranking."""
