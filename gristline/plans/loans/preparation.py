"""Jobs that clean, sort, split, transform and oversample the loan table."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from gristline.functions.randomness import DEFAULT_SEED
from gristline.operators import splits
from gristline.operators.augmentation import jitter, normal_noise, stepped_noise
from gristline.operators.cleaning import nullify_missing
from gristline.operators.features import NullMissing, Recipe, YeoJohnson
from gristline.operators.ordering import get_top_k, with_row_index
from gristline.plans import job
from gristline.plans.loans.applications import (
    CATEGORIES,
    KEY,
    LOAN_SCHEMA,
    NUMBERS,
    SKEWED_NUMBERS,
    STATUS,
    load_loans,
)
from gristline.session import parallel_map
from gristline.sources.delimited import read_csv, read_csv_by_header, write_csv
from gristline.sources.storage import (
    materialize,
    resolve_output_folder,
    safe_overwrite_writer,
    store,
    write_document,
)
from gristline.sources.tables import repartition_small_scan

EXPORT_FILL_VALUE = 1.0
PREVIEW_ROWS = 5

# Jitter settings: the probability of resampling a categorical value, and noise per numeric column.
RESAMPLE_PROBABILITY = 0.1
NOISE = {
    "person_age": stepped_noise(-1, 2),
    "person_income": normal_noise(10),
    "person_emp_length": stepped_noise(-1, 2),
    "loan_amnt": normal_noise(5),
    "loan_int_rate": normal_noise(0.2),
    "loan_percent_income": stepped_noise(0, 100, step=0.001),
    "cb_person_cred_hist_length": stepped_noise(0, 2),
}


@job
def loan_repair_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_income: float = 5_000.0,
) -> DataFrame:
    """Export the loans as CSV with missing numeric values set to 1, then reload and clean them.

    Loans with an income below ``min_income`` are dropped from the result.
    """
    export_path = f"{resolve_output_folder(spark, output_dir)}/filled_loans"
    filled = load_loans(spark, data_dir).fillna(EXPORT_FILL_VALUE, subset=NUMBERS)
    write_csv(repartition_small_scan(filled, KEY), export_path)

    positive_columns = ("person_age", "person_income")
    cleaning_exprs = {name: when(col(name) > 0, col(name)) for name in positive_columns}
    home_ownership = nullif("person_home_ownership", lit(""))
    cleaning_exprs["person_home_ownership"] = coalesce(home_ownership, lit("Unknown"))
    return (
        read_csv(spark, export_path, filled.schema)
        .withColumns(cleaning_exprs)
        .filter(col("person_income") >= min_income)
        .select(KEY, *cleaning_exprs, "person_emp_length", "loan_int_rate")
    )


@job
def example_store(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Store CSV loans as typed examples, two thirds for training and one third for evaluation.

    Splits are assigned by row content, so duplicate applications can't leak between them.
    """
    loans = read_csv_by_header(spark, csv_path, f"{LOAN_SCHEMA}, file_name string")
    examples = splits.group_split(
        loans, [STATUS, *NUMBERS, *CATEGORIES], 2 / 3, rest="eval"
    )
    stored = store(
        examples,
        f"{resolve_output_folder(spark, output_dir)}/examples",
        partition_by=["split"],
    )
    return stored.select(KEY, "split", "loan_amnt", "loan_grade", STATUS)


@job
def loans_sorted_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all loans as JSON Lines by descending amount, plus the first and last five rows."""
    output = resolve_output_folder(spark, output_dir)
    loans = nullify_missing(load_loans(spark, data_dir), ["loan_amnt"])
    amount = col("loan_amnt")
    n_loans = loans.count()
    sort_keys = [amount.isNull(), -amount, col(KEY)]
    rank = col("place")
    ranked_df = with_row_index(loans, sort_keys, "place", n_rows=n_loans).withColumn(
        "place", rank + 1
    )
    tail_df = get_top_k(
        loans, [sort_key.desc() for sort_key in sort_keys], PREVIEW_ROWS
    )
    exports = {
        "sorted_loans": ranked_df,
        "first_loans": get_top_k(loans, sort_keys, PREVIEW_ROWS),
        "last_loans": tail_df.withColumn("place", n_loans + 1 - rank.cast("bigint")),
    }

    def write_export(name: str) -> None:
        path = f"{output}/{name}"
        safe_overwrite_writer(exports[name].sortWithinPartitions(rank), path).json(path)

    parallel_map(spark, write_export, exports)
    return ranked_df.select(KEY, "place", "loan_amnt")


@job
def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the loans into train and test sets, stratified by outcome."""
    loans = load_loans(spark, data_dir).select(KEY, STATUS)
    test_fraction = Fraction(str(test_share))
    return splits.stratified_split(
        loans, KEY, STATUS, lambda n: math.ceil(n * test_fraction), seed
    )


@job
def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the loans in id order into 70% training, 15% evaluation and 15% unlabelled serving."""
    split_sizes = splits.three_way_sizes(Fraction(7, 10), "eval", "serving")
    loans = splits.ordered_split(load_loans(spark, data_dir), [KEY], split_sizes)
    masked_status = when(~splits.in_split("serving"), col(STATUS))
    return loans.select(KEY, "split", masked_status.alias(STATUS))


@job
def power_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply a Yeo-Johnson transform to the skewed features and standardise the result."""
    loans = load_loans(spark, data_dir)
    transformer = YeoJohnson(SKEWED_NUMBERS, suffix="_xf")
    recipe = Recipe(NullMissing(SKEWED_NUMBERS), transformer).fit(loans)
    feature_structs = [
        struct(
            lit(name).alias("feature"),
            col(name).alias("raw_value"),
            lit(params["lambda"]).alias("fitted_lambda"),
            col(f"{name}_xf").alias("value"),
        )
        for name, params in recipe.steps[-1].fitted.items()
    ]
    return recipe.apply(loans).select(KEY, inline(array(*feature_structs)))


@job
def upsample_jitter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample the loans with jitter to ``size`` rows (3x by default) and write them as CSV.

    ``distinct_rows.json`` reports the number of rows with distinct content. Numeric noise has no
    effect on a loan whose numeric features are all missing, so its copies may be duplicates.
    """
    output = resolve_output_folder(spark, output_dir)
    loans = nullify_missing(load_loans(spark, data_dir), NUMBERS)
    size = 3 * loans.count() if size is None else size
    oversampled = splits.oversample_to_size(
        repartition_small_scan(loans, KEY), KEY, size, seed
    )
    oversampled = oversampled.select(KEY, "copy_no", STATUS, *NUMBERS, *CATEGORIES)
    jittered = jitter(
        oversampled,
        [KEY, "copy_no"],
        NOISE,
        CATEGORIES,
        RESAMPLE_PROBABILITY,
        loans,
        seed,
    )
    augmented = materialize(jittered)
    content = struct(STATUS, *NUMBERS, *CATEGORIES)
    counts = augmented.agg(
        count_distinct(KEY, "copy_no").alias("n_rows"),
        count_distinct(content).alias("n_contents"),
    ).first()
    if counts.n_rows != size:
        raise ValueError(f"Made {counts.n_rows} distinct rows instead of {size}")
    write_document(spark, f"{output}/distinct_rows.json", counts.asDict())
    write_csv(augmented, f"{output}/enlarged_loans")
    return augmented
