"""Workflow run tracking: current state, best runs and lineage."""
