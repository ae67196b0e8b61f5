"""Feature engineering for taxi data. All transforms are fitted on training rows only."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, url_encode, when

from gristline.functions.arrays import one_hot
from gristline.functions.columns import recode
from gristline.functions.randomness import DEFAULT_SEED
from gristline.operators import contracts, splits
from gristline.operators.cleaning import drop_incomplete
from gristline.operators.features import (
    AboveMean,
    FillMean,
    FillMedian,
    HashBuckets,
    MinMaxScale,
    NullMissing,
    OneHot,
    QuantileBuckets,
    Recipe,
    Standardize,
    Vocabulary,
)
from gristline.operators.lineage import build_stage_events
from gristline.operators.profiles import profile
from gristline.plans import job
from gristline.plans.taxi.examples import (
    EXAMPLE_SCHEMA,
    FEATURES,
    TRAIN,
    in_dataset,
    load_examples,
)
from gristline.session import run_concurrently
from gristline.sources.delimited import (
    read_csv,
    read_space_delimited,
    source_folder_name,
)
from gristline.sources.storage import materialize, resolve_output_folder, store

DAY_NAMES = {1: "Sun", 2: "Mon", 3: "Tue", 4: "Wed", 5: "Thu", 6: "Fri", 7: "Sat"}
FARE_TABLE_SCHEMA = "example_id bigint, fare double, trip_miles double, trip_seconds bigint, trip_start_day bigint"

# Input and output artifacts of each validated_feature_build stage, under its output directory.
_BUILD_STAGES = {
    "ingest": (["source"], ["examples"]),
    "profile": (["examples"], ["statistics"]),
    "infer": (["examples", "statistics"], ["contract"]),
    "validate": (["examples", "contract"], ["anomalies"]),
    "transform": (["examples"], ["transform", "transformed"]),
}
_ARTIFACT_TYPES = {
    "source": "DataSet",
    "examples": "Examples",
    "statistics": "Statistics",
    "contract": "Schema",
    "anomalies": "Anomalies",
    "transform": "TransformGraph",
    "transformed": "Examples",
}


def _validate_examples(examples: DataFrame, source: str, output: str) -> None:
    spark = examples.sparkSession
    statistics = store(
        profile(examples, FEATURES, by=["dataset"]), f"{output}/statistics"
    )
    is_train = in_dataset(TRAIN)
    contract = contracts.infer_contract(
        examples.filter(is_train),
        FEATURES,
        source=f"dataset {TRAIN} in {source}",
        statistics=statistics.filter(is_train),
    )
    contract.save(spark, f"{output}/contract")
    non_train = examples.filter(~is_train).drop("example_id")
    violations = contracts.count_violations(non_train, contract, by=["dataset"])
    store(contracts.anomalies(violations, by=["dataset"]), f"{output}/anomalies")


def _write_by_dataset(df: DataFrame, path: str) -> DataFrame:
    """Write one partition per dataset.

    ``dataset`` is also kept as a data column because partition values cannot be empty strings.
    """
    with_partition_key = df.withColumn("folder", url_encode("dataset"))
    return store(with_partition_key, path, partition_by=["folder"]).drop("folder")


def _transform_examples(examples: DataFrame, output: str) -> DataFrame:
    spark = examples.sparkSession
    steps = [
        Standardize(["trip_miles"], suffix="_xf"),
        MinMaxScale(["trip_seconds"], if_absent="null", suffix="_xf"),
        QuantileBuckets(["fare"], suffix="_xf"),
        Vocabulary(["payment_type"], null_if_empty=True, suffix="_xf"),
        AboveMean(["tips"], suffix="_xf"),
    ]
    recipe = Recipe(
        NullMissing([name for step in steps for name in step.columns]), steps
    )
    recipe.fit(examples.filter(in_dataset(TRAIN))).save(spark, f"{output}/transform")
    transformed = (
        Recipe.load(spark, f"{output}/transform")
        .apply(examples)
        .select(
            "example_id",
            "dataset",
            *[name for step in steps for name in step.outputs],
            col("trip_start_hour").alias("trip_start_hour_xf"),
        )
    )
    return _write_by_dataset(transformed, f"{output}/transformed")


@job
def validated_feature_build(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build statistics, a contract, anomalies and features from one CSV directory per dataset.

    Anomalies are reported without dropping rows. ``lineage`` records each stage's inputs and
    outputs.
    """
    output = resolve_output_folder(spark, output_dir)
    raw_examples = read_csv(spark, csv_dir, EXAMPLE_SCHEMA)
    tagged = raw_examples.withColumn("dataset", source_folder_name("dataset"))
    examples = _write_by_dataset(tagged, f"{output}/examples")
    _, transformed = run_concurrently(
        spark,
        lambda: _validate_examples(examples, csv_dir, output),
        lambda: _transform_examples(examples, output),
    )
    uris = {name: f"{output}/{name}" for name in _ARTIFACT_TYPES} | {"source": csv_dir}
    store(
        build_stage_events(spark, _BUILD_STAGES, _ARTIFACT_TYPES, uris),
        f"{output}/lineage",
    )
    return transformed


@job
def vocabulary_hash_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_k: int = 1_000,
    n_buckets: int = 10,
) -> DataFrame:
    """Encode tracts using a saved vocabulary with out-of-vocabulary buckets, and hash companies."""
    examples = load_examples(spark, data_dir).withColumnRenamed(
        "dropoff_census_tract", "tract"
    )
    recipe = Recipe(
        NullMissing(["tract", "company"]),
        HashBuckets(["company"], n_buckets, suffix="_xf"),
        Vocabulary(["tract"], top_k, overflow_buckets=n_buckets, suffix="_xf"),
    ).fit(examples.filter(in_dataset(TRAIN)))
    recipe.save(spark, f"{resolve_output_folder(spark, output_dir)}/transform")
    in_vocabulary = col("tract_xf") < recipe.steps[-1].fitted["tract"]["size"]
    return recipe.apply(examples.select("example_id", "tract", "company")).select(
        "example_id",
        when(in_vocabulary, col("tract_xf")).alias("vocabulary_id"),
        "tract_xf",
        "company_xf",
    )


@job
def impute_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric features with training medians or means, and one-hot encode categoricals."""
    median_imputer = FillMedian(["trip_miles", "trip_seconds"])
    mean_imputer = FillMean(["fare"])
    steps = [
        median_imputer,
        mean_imputer,
        OneHot(["payment_type", "company"], suffix="_hot"),
    ]
    examples = load_examples(spark, data_dir)
    recipe = Recipe(
        NullMissing([name for step in steps for name in step.columns]), steps
    )
    transformed = recipe.fit(examples.filter(in_dataset(TRAIN))).apply(examples)
    output_columns = [name for step in steps for name in step.outputs]
    return transformed.select("example_id", *output_columns, "trip_start_hour")


@job
def regression_table_prep(
    spark: SparkSession, text_path: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Prepare a space-delimited fare table for regression.

    Drop incomplete rows, split into train and test sets, standardize distance and duration, and
    add the name and one-hot encoding of the day of week.
    """
    table = read_space_delimited(spark, text_path, FARE_TABLE_SCHEMA)
    complete_rows = drop_incomplete(materialize(table), table.columns)

    def get_split_sizes(n_rows: int) -> dict[str, int]:
        n_train = round(n_rows * Fraction(4, 5))
        return {"train": n_train, "test": n_rows - n_train}

    examples = splits.random_split(complete_rows, "example_id", get_split_sizes, seed)
    scaler = Standardize(["trip_miles", "trip_seconds"], sample=True, suffix="_z")
    day = when(col("trip_start_day").isin(*DAY_NAMES), col("trip_start_day")).cast(
        "int"
    )
    return (
        Recipe(scaler)
        .fit(examples.filter(splits.in_split("train")))
        .apply(examples)
        .select(
            "example_id",
            "split",
            recode(day, DAY_NAMES).alias("day_name"),
            one_hot(day - 1, len(DAY_NAMES)).alias("day_hot"),
            *scaler.outputs,
            "fare",
        )
    )


@job
def random_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split all examples into train, validation and test sets of exactly 60/20/20."""
    ids = load_examples(spark, data_dir).select("example_id")
    sizes = splits.three_way_sizes(Fraction(3, 5), "validation", "test")
    return splits.random_split(ids, "example_id", sizes, seed)
