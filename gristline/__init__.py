"""Gristline: Spark data pipelines for machine learning.

``functions`` contains column expressions, ``operators`` DataFrame transformations and fitted
models, ``sources`` readers and writers, ``streaming`` utilities for restartable streams, and
``plans`` the runnable jobs that combine them.
"""

__version__ = "0.1.0"
