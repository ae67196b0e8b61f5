"""Rule-based comment labelling, with diagnostic reports for improving the rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gristline.operators import labeling
from gristline.plans import job
from gristline.plans.comments.rules import SLICES, rule_votes, signals, spam_rules
from gristline.plans.comments.videos import (
    HAM,
    KEY,
    SPAM,
    hand_label,
    load_comments,
    load_lexicon,
)
from gristline.sources.storage import materialize, resolve_output_folder, store


def _compute_votes(
    spark: SparkSession, data_dir: str, *passthrough_cols: str
) -> DataFrame:
    return rule_votes(
        load_comments(spark, data_dir), load_lexicon(spark, data_dir), *passthrough_cols
    )


@job
def comment_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each comment with part-of-speech counts, person name counts and sentiment."""
    comments = load_comments(spark, data_dir).select(KEY, "text")
    return labeling.annotate(comments, KEY, "text", load_lexicon(spark, data_dir))


@job
def comment_rule_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten rules' votes for each comment: 1 for spam, 0 for ham, -1 for abstain."""
    return _compute_votes(spark, data_dir)


@job
def comment_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the five overlapping slices each comment belongs to."""
    signals_df = signals(load_comments(spark, data_dir), load_lexicon(spark, data_dir))
    return signals_df.select(KEY, *SLICES)


@job
def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule's coverage, overlaps, conflicts and accuracy on ground-truth labels."""
    rule_names = [rule.name for rule in spam_rules()]
    return labeling.rule_summary(
        _compute_votes(spark, data_dir, "label"), rule_names, hand_label()
    )


@job
def vote_buckets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count comments by each rule pair's votes, and write the distribution of votes per comment."""
    patterns = materialize(labeling.vote_patterns(_compute_votes(spark, data_dir), KEY))
    by_vote_count = patterns.groupBy(labeling.count_cast(col("votes")).alias("n_votes"))
    store(
        by_vote_count.agg(F.sum("n_rows").alias("n_comments")),
        f"{resolve_output_folder(spark, output_dir)}/comments_by_votes_cast",
    )
    buckets = labeling.vote_buckets(patterns, len(spam_rules()))
    return buckets.withColumnsRenamed(
        {"n_rows": "n_comments", "first_key": "first_comment_id"}
    )


@job
def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each comment by majority vote of the rules, or -1 on a tie."""
    votes = col("votes")
    return _compute_votes(spark, data_dir).select(
        KEY,
        labeling.count_for(votes, SPAM).alias("n_spam"),
        labeling.count_for(votes, HAM).alias("n_ham"),
        labeling.majority_label(votes).alias("majority_label"),
    )


@job
def label_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate rule reliability without ground truth and predict each comment's spam probability."""
    rules, votes = spam_rules(), col("votes")
    label_matrix = materialize(_compute_votes(spark, data_dir))
    model = labeling.LabelModel.fit(label_matrix, len(rules))
    store(
        model.reliability(spark, rules),
        f"{resolve_output_folder(spark, output_dir)}/rule_reliability",
    )
    return label_matrix.select(
        KEY,
        labeling.count_cast(votes).alias("n_votes"),
        model.probabilities(votes)[SPAM].alias("p_spam"),
        model.label(votes).alias("weak_label"),
    )
