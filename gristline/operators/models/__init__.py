"""Distributed training and scoring on MLlib, with feature transforms saved alongside each model."""
