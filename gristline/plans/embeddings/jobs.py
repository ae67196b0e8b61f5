"""Batching and feature selection jobs for labelled embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from gristline.functions.arrays import rescale
from gristline.functions.columns import finite_or_null
from gristline.functions.randomness import DEFAULT_SEED
from gristline.operators.selection import rank_by_f_score
from gristline.operators.splits import shuffle_epochs
from gristline.plans import job
from gristline.sources.tables import load_table

MAX_PIXEL_VALUE = 255.0


@job
def tensor_epoch_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 3,
    batch_size: int = 64,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rescale the tensors, reshuffle them for each epoch and assign them to batches."""
    vectors = load_table(spark, data_dir, "embeddings")
    scaled = rescale(col("embedding"), MAX_PIXEL_VALUE).alias("scaled")
    shuffled = shuffle_epochs(vectors, "vec_id", epochs, batch_size, seed)
    return shuffled.select("epoch", "vec_id", "place", "batch_no", scaled, "label")


@job
def select_k_best(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Rank embedding dimensions by ANOVA F-score and flag the top ``k`` as selected."""
    elements = load_table(spark, data_dir, "embeddings").select(
        "label", posexplode("embedding").alias("feature_index", "value")
    )
    feature_values = elements.withColumn(
        "value", finite_or_null(col("value").cast("double"))
    )
    return rank_by_f_score(feature_values, "feature_index", "label", k)
