"""Jobs that turn raw accelerometer lines into labeled windows for activity recognition."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    element_at,
    get,
    lit,
    nullif,
    pmod,
    replace,
    split,
    when,
)

from gristline.functions.columns import parse_decimal, parse_integer
from gristline.operators.features import MinMaxScale, Recipe, Vocabulary
from gristline.operators.splits import in_split
from gristline.operators.windows import most_frequent, build_sequence_windows
from gristline.plans import job
from gristline.session import run_concurrently
from gristline.sources.storage import materialize, resolve_output_folder, store
from gristline.sources.tables import load_table, repartition_small_scan

AXES = ["x_acc", "y_acc", "z_acc"]

# In each cohort of 36 user IDs, users 1 to 30 go to the train split and the rest to test.
COHORT_SIZE = 36
TRAINING_USERS = 30

# Four-second windows at 20 Hz, with 50% overlap.
WINDOW_SIZE = 80
WINDOW_SHIFT = 40


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and either six typed fields or a ``rejected_line``."""
    stripped = replace(replace("line", lit(",;")), lit(";"))
    tokenized = lines.withColumn("parts", split(stripped, ","))
    parts = [get("parts", i) for i in range(6)]
    fields = {
        "user_id": parse_integer(parts[0]),
        "activity": nullif(parts[1], lit("")),
        "uptime_ns": parse_integer(parts[2]),
        **dict(zip(AXES, map(parse_decimal, parts[3:]))),
    }
    all_parsed = reduce(Column.__and__, [col(name).isNotNull() for name in fields])
    status = (
        when((F.size("parts") != len(fields)) | (parts[-1] == ""), "bad_shape")
        .when(all_parsed, "ok")
        .otherwise("bad_value")
    )
    is_valid = col("status") == "ok"
    return (
        tokenized.withColumns(fields)
        .withColumn("status", status)
        .select(
            "line_id",
            "status",
            *[when(is_valid, col(name)).alias(name) for name in fields],
            when(~is_valid, col("line")).alias("rejected_line"),
        )
    )


def _load_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        parse_lines(repartition_small_scan(load_table(spark, data_dir, "sensor_lines")))
    )


def prepare_readings(parsed: DataFrame) -> tuple[DataFrame, Recipe]:
    """Split valid readings by user, then encode and scale them, fitting on the train split only."""
    is_train_user = pmod("user_id", lit(COHORT_SIZE)).between(1, TRAINING_USERS)
    readings = parsed.filter("status = 'ok'")
    readings = readings.withColumn(
        "split", when(is_train_user, "train").otherwise("test")
    )
    recipe = Recipe([Vocabulary(["activity"], suffix="_id"), MinMaxScale(AXES)])
    fitted = recipe.fit(readings.filter(in_split("train")))
    examples = fitted.apply(readings).select(
        "line_id", "user_id", "split", "activity_id", *AXES
    )
    return examples, fitted


@job
def sensor_line_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse valid sensor lines into one table and quarantine the rest, unchanged, in another."""
    output = resolve_output_folder(spark, output_dir)
    parsed = _load_parsed_lines(spark, data_dir)
    readings = parsed.filter("status = 'ok'").drop("status", "rejected_line")
    rejects = parsed.filter("status != 'ok'").selectExpr(
        "line_id", "status", "rejected_line AS line"
    )
    run_concurrently(
        spark,
        lambda: store(readings, f"{output}/readings"),
        lambda: store(rejects, f"{output}/rejected_lines"),
    )
    return parsed.drop("rejected_line")


@job
def sensor_feature_prep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write train and test readings with encoded activities and scaled axes, and the transform."""
    output = resolve_output_folder(spark, output_dir)
    examples, recipe = prepare_readings(_load_parsed_lines(spark, data_dir))
    recipe.save(spark, f"{output}/transform")
    return store(examples, f"{output}/examples", partition_by=["split"])


@job
def sensor_activity_windows(
    spark: SparkSession,
    data_dir: str,
    size: int = WINDOW_SIZE,
    shift: int = WINDOW_SHIFT,
) -> DataFrame:
    """Build sliding windows over each user's readings, labeled with the most frequent activity."""
    examples, _ = prepare_readings(_load_parsed_lines(spark, data_dir))
    columns = ["line_id", *AXES, "activity_id"]
    windows = build_sequence_windows(
        examples, ["user_id", "split"], ["line_id"], columns, size, shift
    )
    return windows.select(
        "user_id",
        "window_no",
        "split",
        element_at("line_id", 1).alias("first_line_id"),
        *AXES,
        most_frequent(col("activity_id")).alias("activity_id"),
    )


@job
def sensor_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and distinct users per activity to show class imbalance."""
    parsed = parse_lines(
        repartition_small_scan(load_table(spark, data_dir, "sensor_lines"))
    )
    counts = parsed.groupBy("activity").agg(
        count("user_id").alias("n_readings"), count_distinct("user_id").alias("n_users")
    )
    return counts.filter("n_readings > 0")
