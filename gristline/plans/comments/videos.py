"""Video comment datasets. Entire videos are held out to evaluate models on unseen videos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from gristline.functions.randomness import DEFAULT_SEED
from gristline.operators.cleaning import union_by_name
from gristline.operators.joins import skew_aware_join
from gristline.operators.labeling import ABSTAIN
from gristline.operators.splits import sample_condition, stratified_split
from gristline.operators.vocabulary import build_sorted_vocabulary
from gristline.plans import job
from gristline.sources.delimited import read_csv_by_header
from gristline.sources.storage import materialize
from gristline.sources.tables import load_table, repartition_small_scan

KEY = "comment_id"
HAM, SPAM = 0, 1
CLASS_NAMES = {HAM: "ham", SPAM: "spam"}
HELD_OUT_EVERY = 5


def load_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all comments, repartitioning small inputs for parallel text processing."""
    return repartition_small_scan(load_table(spark, data_dir, "video_comments"), KEY)


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lexicon with each word's class, sentiment and synonym."""
    return load_table(spark, data_dir, "word_lexicon")


def hand_label() -> Column:
    """Return the manually annotated label, or null if it is neither ham nor spam."""
    return when(col("label").isin(HAM, SPAM), col("label"))


def with_videos(comments: DataFrame) -> DataFrame:
    """Add a 1-based ``video`` index by file name and flag every fifth video as ``held_out``."""
    videos = build_sorted_vocabulary(comments, "file_name").select(
        "file_name", (col("id") + 1).cast("int").alias("video")
    )
    indexed_df = skew_aware_join(comments, videos, ["file_name"])
    return indexed_df.withColumn("held_out", col("video") % HELD_OUT_EVERY == 0)


def load_labelled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually labelled comments with their video index and holdout flag."""
    return with_videos(load_comments(spark, data_dir)).filter(hand_label().isNotNull())


@job
def comment_files_load(
    spark: SparkSession,
    csv_path: str,
    n_test: int = 250,
    n_dev: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Combine per-video CSV files into train, development, validation and test sets.

    Training labels are masked to simulate a weak supervision setting.
    """
    column_mapping = {"content": "text", "class": "label"}
    schema = f"{KEY} bigint, text string, label int"
    raw_df = read_csv_by_header(
        spark, csv_path, schema, column_mapping, file_column="file_name"
    )
    comments = with_videos(materialize(raw_df))

    train_df = comments.filter("NOT held_out")
    train_df = train_df.withColumns(
        {
            "split": lit("train"),
            "in_dev": sample_condition(train_df, KEY, n_dev, seed),
            "shown_label": lit(ABSTAIN),
        }
    )
    holdout_df = stratified_split(
        comments.filter("held_out"), KEY, "label", lambda _: n_test, seed, rest="valid"
    ).withColumns(
        {"in_dev": lit(False), "shown_label": coalesce("label", lit(ABSTAIN))}
    )
    columns = [KEY, "video", "held_out", "split", "in_dev", "shown_label", "text"]
    return union_by_name([train_df, holdout_df]).select(*columns)
