"""Loan applications: preparation, feature selection, and credit models."""
