"""Jobs over workflow run status records, which may include duplicates, late data and updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    explode_outer,
    lit,
    posexplode,
    struct,
    try_element_at,
)

from gristline.functions.arrays import length_or_zero
from gristline.functions.columns import finite_or_null
from gristline.operators.joins import semi_join
from gristline.operators.lineage import LineageGraph
from gristline.operators.ordering import get_latest_per_key
from gristline.plans import job
from gristline.sources.storage import materialize, resolve_output_folder
from gristline.sources.tables import load_table
from gristline.streaming.arrivals import FILES_PER_BATCH, drain, read_folder_stream
from gristline.streaming.sinks import KeyedTable, id_range_partition

RECORD_SCHEMA = """record_id bigint, run_id bigint, experiment string, run_name string,
    state string, reported_at timestamp_ntz,
    metrics array<struct<name: string, value: double>>,
    events array<struct<
        event_type: string, artifact_id: bigint, artifact_type: string, uri: string,
        properties: array<struct<name: string, value: string>>>>"""
RECENCY_ORDER = ["reported_at", "record_id"]

_STATE_SCHEMA = (
    "run_id bigint, record_id bigint, experiment string, run_name string, state string, "
    "reported_at timestamp_ntz, n_metrics int, n_events int"
)


def _last_value(array_column: str, name: Column) -> Column:
    """Return the value of the last entry matching ``name`` in an array of name/value structs."""
    matches = F.filter(array_column, lambda entry: entry["name"] == name)
    return try_element_at(matches, lit(-1))["value"]


def _load_artifact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    records = load_table(spark, data_dir, "run_records")
    run_columns = ["run_id", "experiment", *RECENCY_ORDER]
    events = records.select(
        *run_columns, posexplode("events").alias("event_no", "event")
    )
    return events.select(*run_columns, "event_no", "event.*").filter(
        "artifact_id IS NOT NULL"
    )


@job
def run_state_upsert(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest status record for each run, ignoring older records that arrive late."""
    state_table = KeyedTable(
        f"{resolve_output_folder(spark, output_dir)}/run_states",
        _STATE_SCHEMA,
        merge=lambda df: get_latest_per_key(df, ["run_id"], RECENCY_ORDER),
        locality=id_range_partition("run_id"),
    )
    lengths = {f"n_{name}": length_or_zero(col(name)) for name in ("metrics", "events")}
    records = read_folder_stream(spark, landing_dir, RECORD_SCHEMA, files_per_batch)
    updates = records.withColumns(lengths).drop("metrics", "events")
    drain(updates, f"{state_table.folder}/checkpoint", state_table.upsert)
    return state_table.read(spark)


@job
def best_runs(spark: SparkSession, data_dir: str, metric: str = "auc") -> DataFrame:
    """Find the completed run with the highest metric for each experiment and run name."""
    records = load_table(spark, data_dir, "run_records")
    records = records.withColumn(
        "value", finite_or_null(_last_value("metrics", lit(metric)))
    )
    latest = get_latest_per_key(
        records.drop("metrics", "events"), ["run_id"], RECENCY_ORDER
    )
    best = F.max(struct("value", "reported_at", "run_id"))
    return (
        latest.filter("state = 'COMPLETED' AND value IS NOT NULL")
        .groupBy("experiment", "run_name")
        .agg(
            best["run_id"].alias("run_id"),
            best["value"].alias(metric),
            count("*").alias("n_runs"),
        )
    )


@job
def parent_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each artifact's parents: the inputs of every run that produced it."""
    return LineageGraph(_load_artifact_events(spark, data_dir)).parents()


@job
def source_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each model's lineage to its upstream datasets, across any number of runs."""
    events = _load_artifact_events(spark, data_dir)
    artifacts = events.filter(col("artifact_type").isin("DataSet", "Model"))
    artifacts = materialize(artifacts.select("artifact_id", "artifact_type").distinct())
    datasets = artifacts.filter("artifact_type = 'DataSet'").selectExpr(
        "artifact_id AS origin_id"
    )
    descendants = LineageGraph(events).descendants(datasets)
    models = semi_join(
        descendants, artifacts.filter("artifact_type = 'Model'"), ["artifact_id"]
    )
    return models.selectExpr(
        "artifact_id AS model_id", "origin_id AS dataset_id", "hops"
    )


@job
def artifact_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each artifact's type, URI, experiment and properties from its latest event."""
    events = _load_artifact_events(spark, data_dir).drop("run_id", "event_type")
    latest = get_latest_per_key(events, ["artifact_id"], [*RECENCY_ORDER, "event_no"])
    property_names = array_distinct(array_compact("properties.name"))
    return latest.withColumn("property_name", explode_outer(property_names)).select(
        "artifact_id",
        "property_name",
        _last_value("properties", col("property_name")).alias("property_value"),
        "artifact_type",
        "uri",
        "experiment",
    )
