"""Word count and TF-IDF jobs for a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from gristline.operators.features import Recipe, TfIdf
from gristline.operators.terms import word_counts
from gristline.plans import job
from gristline.sources.delimited import write_lines
from gristline.sources.storage import materialize, resolve_output_folder
from gristline.sources.tables import load_table, repartition_small_scan


@job
def word_count(
    spark: SparkSession, pattern: str, output_dir: str | None = None
) -> DataFrame:
    """Count the words in all text files matching a glob pattern and write the counts as text."""
    counts = materialize(word_counts(spark.read.text(pattern), "value"))
    output_path = f"{resolve_output_folder(spark, output_dir)}/word_counts"
    write_lines(counts, concat_ws(": ", "word", "n"), output_path)
    return counts


@job
def tfidf(spark: SparkSession, data_dir: str, max_terms: int = 5_000) -> DataFrame:
    """Compute per-document TF-IDF weights for the corpus's ``max_terms`` most frequent terms."""
    documents = repartition_small_scan(
        load_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
    (vectorizer,) = Recipe(TfIdf(["text"], max_terms=max_terms)).fit(documents).steps
    return vectorizer.term_weights(documents, "doc_id", "text")
