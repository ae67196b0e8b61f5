"""Exploratory data analysis of the loan table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gristline.operators import statistics
from gristline.operators.cleaning import nullify_missing, union_by_name
from gristline.plans import job
from gristline.plans.loans.applications import CATEGORIES, NUMBERS, STATUS, load_loans


@job
def loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature: null count, plus quartiles if numeric or the mode if categorical."""
    loans = nullify_missing(load_loans(spark, data_dir), NUMBERS)
    numeric_stats = statistics.describe(loans, NUMBERS)
    categorical_stats = statistics.describe_categories(
        statistics.count_values(loans, CATEGORIES)
    )
    null_counts = statistics.count_nulls(loans, [*NUMBERS, *CATEGORIES])
    return null_counts.join(
        union_by_name([numeric_stats, categorical_stats]), "feature", "left"
    ).fillna(0, ["n_present"])


@job
def loan_class_means(spark: SparkSession, data_dir: str, by: str = STATUS) -> DataFrame:
    """Compute numeric feature means per class (loan outcome by default) to compare the classes."""
    return statistics.compute_group_means(
        nullify_missing(load_loans(spark, data_dir), NUMBERS), [by], NUMBERS
    )
