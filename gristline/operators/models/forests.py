"""Load saved MLlib forests, creating the Python wrappers for their trees lazily.

PySpark 4.1 discovers a model's parameters by reading every attribute that isn't a plain property.
This wraps every tree whenever a forest is loaded, at a cost of about 80 JVM calls per tree.
"""

from __future__ import annotations

from typing import Self

from pyspark.ml import classification


class RandomForestClassificationModel(classification.RandomForestClassificationModel):
    """A fitted random forest classifier."""

    @property
    def trees(self) -> list:
        """The individual decision tree models."""
        return super().trees

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a forest saved by MLlib."""
        java_model = classification.RandomForestClassificationModel.read()._jread.load(
            path
        )
        forest = cls(java_model)
        forest._transfer_params_from_java()
        return forest
