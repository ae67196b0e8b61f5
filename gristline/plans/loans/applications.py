"""Schema, loaders and label filters for the loan applications table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from gristline.functions.columns import recode
from gristline.sources.delimited import read_csv_by_header
from gristline.sources.tables import load_table

KEY = "loan_id"
STATUS = "loan_status"
NUMBERS = [
    "person_age",
    "person_income",
    "person_emp_length",
    "loan_amnt",
    "loan_int_rate",
    "loan_percent_income",
    "cb_person_cred_hist_length",
]
SKEWED_NUMBERS = ["person_age", "person_income", "loan_amnt", "loan_percent_income"]
CATEGORIES = [
    "person_home_ownership",
    "loan_intent",
    "loan_grade",
    "cb_person_default_on_file",
]
GRADES = ["A", "B", "C", "D", "E", "F", "G"]
STATUS_NAMES = ["Non-Default", "Default"]

LOAN_SCHEMA = ", ".join(
    [
        f"{KEY} bigint",
        f"{STATUS} int",
        *[f"{name} double" for name in NUMBERS],
        *[f"{name} string" for name in CATEGORIES],
    ]
)


def load_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all loan applications."""
    return load_table(spark, data_dir, "loan_applications")


def read_loan_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read loan applications from CSV files with a header row."""
    return read_csv_by_header(spark, csv_path, LOAN_SCHEMA)


def filter_known_outcomes(loans: DataFrame) -> DataFrame:
    """Return the loans whose status is repaid (0) or defaulted (1)."""
    return loans.filter(col(STATUS).isin(0, 1))


def grade_index() -> Column:
    """Encode the loan grade as a 0-based class index, or null for an unknown grade."""
    return recode(
        col("loan_grade"), {grade: index for index, grade in enumerate(GRADES)}
    )


def label_graded_loans(loans: DataFrame) -> DataFrame:
    """Filter to loans with a valid grade and add its class index as ``label``."""
    return loans.filter(col("loan_grade").isin(*GRADES)).withColumn(
        "label", grade_index()
    )
