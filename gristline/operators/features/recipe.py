"""Fit feature transforms on training data and apply them to other datasets without refitting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import KW_ONLY, asdict, dataclass, replace
from functools import partial
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession

from gristline.functions.columns import column
from gristline.operators.statistics import compute_moments
from gristline.session import run_concurrently
from gristline.sources.storage import read_document, write_document


@dataclass
class Step:
    """A column transform that writes ``<column><suffix>``, overwriting its inputs by default.

    ``fitted`` holds each column's fitted parameters as JSON-serializable values. If
    ``uses_moments`` is set, they come from ``statistics.compute_moments``, which runs in one
    shared pass per stage.
    """

    kinds: ClassVar[dict[str, type[Step]]] = {}
    uses_moments: ClassVar[bool] = False

    columns: Sequence[str]
    _: KW_ONLY
    suffix: str = ""
    fitted: dict[str, Any] | None = None

    def __init_subclass__(cls) -> None:
        Step.kinds[cls.__name__] = cls

    @property
    def outputs(self) -> list[str]:
        """The step's output column names."""
        return [name + self.suffix for name in self.columns]

    def learn(self, train_df: DataFrame) -> dict[str, Any]:
        """Compute each column's fitted parameters, separately from the shared moments pass."""
        return dict.fromkeys(self.columns)

    def expression(self, value: Column, fitted: Any) -> Column:
        """Return the transform expression for one column."""
        raise NotImplementedError

    def apply(self, df: DataFrame) -> DataFrame:
        """Add or replace the output columns."""
        return df.withColumns(
            {
                output: self.expression(column(name), self.fitted[name])
                for name, output in zip(self.columns, self.outputs)
            }
        )

    def save(self, folder: str) -> dict[str, Any]:
        """Write any fitted tables under ``folder`` and return the remaining state as a dict."""
        return asdict(self)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, description: dict[str, Any]
    ) -> Step:
        """Rebuild a saved step."""
        return cls(**description)


class Recipe:
    """A feature pipeline. Each stage is one step or a list of steps fitted on the same input.

    Each stage receives the output of the preceding stages.
    """

    def __init__(self, *stages: Step | Sequence[Step]) -> None:
        self.stages = [
            [stage] if isinstance(stage, Step) else list(stage) for stage in stages
        ]

    @property
    def steps(self) -> list[Step]:
        """All steps in execution order."""
        return [step for stage in self.stages for step in stage]

    def inputs(self, outputs: Sequence[str] = ()) -> list[str]:
        """Return the input columns required to run all steps and produce ``outputs``."""
        required, produced = [], set()
        for step in self.steps:
            required += [name for name in step.columns if name not in produced]
            produced.update(step.outputs)
        return list(
            dict.fromkeys(required + [name for name in outputs if name not in produced])
        )

    def fit(self, train_df: DataFrame) -> Recipe:
        """Return a copy of the recipe fitted only on ``train_df``."""
        fitted_stages = []
        for stage in self.stages:
            fitted_stages.append(
                _fit_stage(stage, Recipe(*fitted_stages).apply(train_df))
            )
        return Recipe(*fitted_stages)

    def apply(self, df: DataFrame) -> DataFrame:
        """Transform ``df``. Fitted statistics are inlined as literals, so no extra pass is needed."""
        for step in self.steps:
            if step.fitted is None:
                raise ValueError(
                    f"{type(step).__name__} must be fitted before it is applied"
                )
            df = step.apply(df)
        return df

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``recipe.json`` and any vocabularies to ``folder``."""
        descriptions = [
            {"kind": type(step).__name__, **step.save(f"{folder}/step-{idx}")}
            for idx, step in enumerate(self.steps)
        ]
        write_document(spark, f"{folder}/recipe.json", descriptions)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Recipe:
        """Read a saved recipe, ready to be applied."""
        steps = [
            Step.kinds[description.pop("kind")].load(
                spark, f"{folder}/step-{idx}", description
            )
            for idx, description in enumerate(
                read_document(spark, f"{folder}/recipe.json")
            )
        ]
        return cls(*steps)


def _fit_stage(stage: Sequence[Step], train_df: DataFrame) -> list[Step]:
    moment_cols = {name for step in stage if step.uses_moments for name in step.columns}
    moments, *step_params = run_concurrently(
        train_df.sparkSession,
        lambda: compute_moments(train_df, sorted(moment_cols)),
        *[partial(step.learn, train_df) for step in stage],
    )
    return [
        replace(
            step,
            fitted=(
                {name: moments[name] for name in step.columns}
                if step.uses_moments
                else params
            ),
        )
        for step, params in zip(stage, step_params)
    ]
