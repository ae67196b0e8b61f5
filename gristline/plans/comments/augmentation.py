"""Augment training comments with small, label-preserving edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from gristline.functions.randomness import DEFAULT_SEED, random_bits
from gristline.operators.augmentation import TextEditor
from gristline.operators.ordering import get_latest_per_key
from gristline.plans import job
from gristline.plans.comments.videos import KEY, load_comments, load_lexicon
from gristline.sources.storage import materialize, resolve_output_folder, store

# Sampling probability per edit. Synonym edits apply to far more comments than the other two.
EDIT_PROBABILITIES = {
    "change_person": 0.05,
    "swap_adjectives": 0.05,
    "verb_synonym": 0.3,
    "noun_synonym": 0.3,
    "adjective_synonym": 0.3,
}


def generate_augmented_copies(
    comments: DataFrame, lexicon: DataFrame, n_copies: int, n_edits: int, seed: int
) -> DataFrame:
    """Return each comment and its copies, flagging originals and modified copies as ``kept``."""
    labelled = comments.select(KEY, "text", "label")
    copies = TextEditor(lexicon, seed).augment(
        labelled, KEY, EDIT_PROBABILITIES, n_copies, n_edits
    )
    should_keep = (col("copy_no") == 0) | (size("edits") > 0)
    return copies.select(
        KEY, "copy_no", "edits", "text", should_keep.alias("kept"), "label"
    )


@job
def comment_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply each of the five edits to every eligible comment, and write one example per edit."""
    editor = TextEditor(load_lexicon(spark, data_dir), seed)
    edited = materialize(
        editor.all_edits(load_comments(spark, data_dir).select(KEY, "text"), KEY)
    )
    preview = get_latest_per_key(edited, ["edit"], [random_bits(seed, KEY, "edit")])
    store(preview, f"{resolve_output_folder(spark, output_dir)}/edit_preview")
    return edited.drop("text")


@job
def augment_comments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_copies: int = 2,
    n_edits: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a training set augmented with copies modified by random sequences of edits."""
    comments = load_comments(spark, data_dir)
    lexicon = load_lexicon(spark, data_dir)
    copies = generate_augmented_copies(comments, lexicon, n_copies, n_edits, seed)
    store(
        copies.filter("kept").drop("kept"),
        f"{resolve_output_folder(spark, output_dir)}/training_set",
    )
    return copies
