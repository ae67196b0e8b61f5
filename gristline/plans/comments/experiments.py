"""Evaluate changes to the training data or the model on held-out videos.

Each classifier learns one weight per word in its training data. If there are more than
``max_train_rows`` training comments, they are randomly downsampled to that size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit, regexp_replace, when

from gristline.functions.randomness import DEFAULT_SEED
from gristline.functions.text import WORD_CHARACTER
from gristline.operators.cleaning import tagged_union
from gristline.operators.features import Recipe, TermCounts
from gristline.operators.metrics import accuracy, compute_slice_metrics
from gristline.operators.models.learners import logistic_regression
from gristline.operators.models.model import Model
from gristline.plans import job
from gristline.plans.comments.augmentation import generate_augmented_copies
from gristline.plans.comments.classifiers import MAX_TRAIN_ROWS, training_comments
from gristline.plans.comments.rules import SLICES, signals
from gristline.plans.comments.videos import KEY, load_labelled_comments, load_lexicon
from gristline.session import parallel_map
from gristline.sources.storage import materialize, resolve_output_folder


def _fit(train: DataFrame, text_col: str) -> Model:
    vectorizer = TermCounts([text_col], suffix="_counts")
    return Model.fit(
        train,
        None,
        "label",
        Recipe(vectorizer),
        vectorizer.outputs,
        logistic_regression(),
    )


@job
def augmentation_gain(
    spark: SparkSession,
    data_dir: str,
    n_copies: int = 2,
    n_edits: int = 2,
    max_train_rows: int = MAX_TRAIN_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare the accuracy of a classifier trained on original versus augmented comments."""
    comments = load_labelled_comments(spark, data_dir)
    lexicon = load_lexicon(spark, data_dir)
    test = comments.filter("held_out")
    originals = training_comments(comments, max_train_rows)
    examples = generate_augmented_copies(
        originals, lexicon, n_copies, n_edits, seed
    ).filter("kept")
    training_sets = {"original": examples.filter("copy_no = 0"), "augmented": examples}

    def evaluate(name: str) -> tuple[str, DataFrame]:
        train = training_sets[name]
        return name, _fit(train, "text").score(test).agg(
            lit(train.count()).cast("bigint").alias("n_train"),
            count("*").alias("n_test"),
            accuracy("label").alias("accuracy"),
        )

    return tagged_union(
        dict(parallel_map(spark, evaluate, training_sets)), "training_set"
    )


def _with_slice_tokens(text: Column) -> Column:
    """Append the slice name and a slice-prefixed copy of every word for each matching slice.

    A linear model then learns shared weights plus a correction per slice (Daumé III, 2007).
    """

    def build_slice_tokens(slice_name: str) -> Column:
        prefixed_words = regexp_replace(
            text, WORD_CHARACTER + "{2,}", f"{slice_name}_$0"
        )
        return when(col(slice_name), concat_ws(" ", lit(slice_name), prefixed_words))

    return concat_ws(" ", text, *map(build_slice_tokens, SLICES))


@job
def slice_aware_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Compare per-slice metrics of a baseline classifier and one with slice-specific weights."""
    output_path = resolve_output_folder(spark, output_dir)
    comments = load_labelled_comments(spark, data_dir).select(
        KEY, "held_out", "label", "text"
    )
    slices = signals(comments, load_lexicon(spark, data_dir)).select(KEY, *SLICES)
    text_variants = {
        "plain": col("text"),
        "slice_aware": _with_slice_tokens(col("text")),
    }
    df = materialize(comments.join(slices, KEY)).withColumns(text_variants)
    train = training_comments(df, max_train_rows)

    def evaluate(name: str) -> tuple[str, DataFrame]:
        model = _fit(train, name)
        model.save(spark, f"{output_path}/{name}")
        predictions = model.score(df.filter("held_out"))
        return name, compute_slice_metrics(predictions, "label", "prediction", SLICES)

    scores = tagged_union(dict(parallel_map(spark, evaluate, text_variants)), "model")
    return scores.withColumnRenamed("n_positive", "n_spam")
