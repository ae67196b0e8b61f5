"""Log processing jobs. Lines may arrive late or more than once, and are counted exactly once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    inline,
    lit,
    max_by,
    min_by,
    regexp_extract,
    shiftright,
    size,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from gristline.functions.arrays import total
from gristline.functions.logs import (
    ERROR_LEVELS,
    METRIC_MARKERS,
    parse_drift_fields,
    parse_log_fields,
    extract_metric,
    is_drift_line,
)
from gristline.functions.times import start_of_hour
from gristline.operators.cleaning import tagged_union
from gristline.operators.ordering import with_running_totals
from gristline.plans import job
from gristline.sources.delimited import (
    line_position_columns,
    add_line_numbers,
    read_numbered_lines,
)
from gristline.sources.storage import materialize, resolve_output_folder, store
from gristline.sources.tables import load_table, read_or_empty, repartition_small_scan
from gristline.streaming.arrivals import FILES_PER_BATCH, drain, read_folder_stream
from gristline.streaming.sinks import (
    KeyedTable,
    IdDeduplicator,
    sum_by_key,
    month_partition,
    overwrite_partitions,
)

ROUTED_TYPES = ("training", "drift")
SHIPPED_SCHEMA = "line_id bigint, line string"

# Matches the log message that marks the start of a training run.
RUN_START = r"\AFit begins on ([0-9]{1,18}) rows\z"

_EVENT_SCHEMA = (
    "line_id bigint, log_type string, parsed boolean, log_timestamp timestamp_ntz, "
    "log_level string, logger string, log_message string"
)
_HOUR_KEY = ["log_type", "hour_start"]
_HOUR_SCHEMA = (
    "log_type string, hour_start timestamp_ntz, n_lines bigint, n_errors bigint, "
    "n_drift_events bigint, mean_f1 double, f1_sum double, f1_count bigint"
)


def read_log_stream(
    spark: SparkSession,
    log_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    plain_text: bool = False,
    log_types: Sequence[str] = ROUTED_TYPES,
) -> DataFrame:
    """Read every ``<log_dir>/<type>`` folder into one stream of lines tagged with ``log_type``.

    The input is Parquet files of numbered lines or, with ``plain_text``, rotated log files of
    any size. Use ``with_line_ids`` to assign IDs to plain-text lines in each micro-batch.
    """

    def read_lines(folder: str) -> DataFrame:
        if not plain_text:
            return read_folder_stream(spark, folder, SHIPPED_SCHEMA, files_per_batch)
        lines = read_folder_stream(
            spark, folder, "value string", files_per_batch, "text"
        )
        return lines.select(col("value").alias("line"), *line_position_columns())

    return tagged_union(
        {name: read_lines(f"{log_dir}/{name}") for name in log_types}, "log_type"
    )


def with_line_ids(batch_df: DataFrame) -> DataFrame:
    """Add ``line_id`` to a ``read_log_stream`` micro-batch if absent, from file and line number."""
    if "line_id" in batch_df.columns:
        return batch_df
    line_id = shiftright(xxhash64("part_path"), 1) + col("line_no")
    return add_line_numbers(batch_df, "part_path").select(
        "log_type", line_id.alias("line_id"), "line"
    )


def _is_drift_event() -> Column:
    return (col("log_type") == "drift") & is_drift_line(col("line"))


@job
def log_stream_route(
    spark: SparkSession,
    log_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    plain_text: bool = False,
) -> DataFrame:
    """Deduplicate and parse new log lines, and write them to ``events/log_type=<type>``."""
    output = resolve_output_folder(spark, output_dir)
    deduplicator = IdDeduplicator(f"{output}/events_seen", "line_id")

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = deduplicator.first_deliveries(with_line_ids(batch_df), batch_id)
        events = lines.withColumns(
            {**parse_log_fields(col("line")), "delivery": lit(batch_id)}
        )
        overwrite_partitions(
            events.drop("line"), f"{output}/events", ["log_type", "delivery"]
        )

    log_stream = read_log_stream(spark, log_dir, files_per_batch, plain_text)
    drain(log_stream, f"{output}/events_checkpoint", route_batch)
    return read_or_empty(spark, f"{output}/events", _EVENT_SCHEMA)


@job
def log_training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract F1 scores and per-class false positive and negative rates from log messages."""
    line = col("line")
    lines = load_table(spark, data_dir, "log_lines")
    has_metric = reduce(Column.__or__, map(line.contains, METRIC_MARKERS.values()))
    lines = repartition_small_scan(
        lines.filter(has_metric).select("line_id", "log_type", "line")
    )
    entries = concat(*[extract_metric(line, metric) for metric in METRIC_MARKERS])
    metrics = lines.select("line_id", "log_type", inline(entries))
    return metrics.select(
        "line_id", "metric", "class_index", "log_type", "value"
    ).distinct()


@job
def log_training_runs(
    spark: SparkSession, log_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each training run's sample count, timing, outcome and F1 from plain-text logs.

    A run spans from its start message up to the next one in the same file, ordered by line number
    rather than timestamp. The results are written to ``training_runs``.
    """
    lines = read_numbered_lines(spark, log_dir).withColumns(
        parse_log_fields(col("line"))
    )
    n_samples = regexp_extract("log_message", RUN_START, 1).try_cast("bigint")
    f1_scores = extract_metric(col("line"), "f1_score")["value"]
    events = lines.select(
        "file_name",
        "line_no",
        "log_timestamp",
        when(col("parsed"), n_samples).alias("n_samples"),
        col("log_level").isin(*ERROR_LEVELS).alias("is_error"),
        try_element_at(f1_scores, lit(-1)).alias("f1_score"),
    )
    start_flag = col("n_samples").isNotNull().cast("int")
    events = with_running_totals(
        materialize(events), ["line_no"], {"run": start_flag}, ["file_name"]
    )

    def line_no_if_not_null(column: str) -> Column:
        return when(col(column).isNotNull(), col("line_no"))

    run_events = events.withColumn("run", col("run") + start_flag).filter("run > 0")
    runs = run_events.groupBy("file_name", "run").agg(
        F.min("line_no").alias("start_line"),
        F.max("n_samples").alias("n_samples"),
        count("*").alias("n_lines"),
        min_by("log_timestamp", line_no_if_not_null("log_timestamp")).alias(
            "started_at"
        ),
        max_by("log_timestamp", line_no_if_not_null("log_timestamp")).alias("ended_at"),
        bool_or("is_error").alias("failed"),
        max_by("f1_score", line_no_if_not_null("f1_score")).alias("f1_score"),
    )
    return store(
        runs.drop("run"), f"{resolve_output_folder(spark, output_dir)}/training_runs"
    )


@job
def log_drift_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse drift detections from the drift logs into typed events."""
    drift_lines = load_table(spark, data_dir, "log_lines").filter(_is_drift_event())
    fields = parse_drift_fields(col("line"))
    return (
        drift_lines.withColumns(fields)
        .select("line_id", "file_name", *fields)
        .distinct()
    )


@job
def log_hourly_health(
    spark: SparkSession,
    log_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    plain_text: bool = False,
) -> DataFrame:
    """Upsert hourly line, error and drift event counts and mean F1, including late data."""
    output = resolve_output_folder(spark, output_dir)
    f1_scores = extract_metric(col("line"), "f1_score")["value"]
    measures = {
        "n_lines": lit(1),
        "n_errors": col("log_level").isin(*ERROR_LEVELS).cast("int"),
        "n_drift_events": _is_drift_event().cast("int"),
        "f1_sum": total(col("f1_scores")),
        "f1_count": size("f1_scores"),
    }

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        hourly_totals = sum_by_key(_HOUR_KEY, list(measures))(df)
        return hourly_totals.withColumn("mean_f1", try_divide("f1_sum", "f1_count"))

    health_table = KeyedTable(
        f"{output}/hourly_health",
        _HOUR_SCHEMA,
        aggregate_hourly,
        month_partition("hour_start"),
    )
    deduplicator = IdDeduplicator(f"{health_table.folder}/seen", "line_id")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = deduplicator.first_deliveries(with_line_ids(batch_df), batch_id)
        events = lines.withColumns(
            {**parse_log_fields(col("line")), "f1_scores": f1_scores}
        )
        hour = start_of_hour(col("log_timestamp"))
        line_measures = events.filter("parsed").withColumns(
            {"hour_start": hour, **measures}
        )
        health_table.upsert(materialize(aggregate_hourly(line_measures)), batch_id)

    log_stream = read_log_stream(spark, log_dir, files_per_batch, plain_text)
    drain(log_stream, f"{health_table.folder}/checkpoint", upsert_batch)
    return health_table.read(spark).drop("f1_sum", "f1_count")
