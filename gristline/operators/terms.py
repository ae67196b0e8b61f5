"""Word and word n-gram counts in long format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    posexplode_outer,
    size,
)

from gristline.functions.arrays import tally
from gristline.functions.text import ascii_words, ngrams, terms
from gristline.operators.joins import skew_aware_join
from gristline.operators.vocabulary import build_sorted_vocabulary
from gristline.sources.storage import materialize


def word_counts(df: DataFrame, text_col: str) -> DataFrame:
    """Count the occurrences of each ``word``, a sequence of ASCII letters and apostrophes."""
    words = df.select(explode(ascii_words(col(text_col))).alias("word"))
    return words.groupBy("word").agg(count("*").alias("n"))


def compute_term_frequencies(
    documents: DataFrame, text_col: str, max_n: int = 1
) -> DataFrame:
    """Compute the ``total`` count and document frequency ``df`` of each ``term``.

    Each document's distinct terms are appended to its full term list, so both metrics are simple
    counts that are partially aggregated before the shuffle. A null sentinel term is also appended
    to every document, so its ``df`` is the number of documents.
    """
    tokenized = documents.select(ngrams(terms(col(text_col)), max_n).alias("terms"))
    combined_terms = concat(
        "terms", array_distinct("terms"), array(lit(None).cast("string"))
    )
    term_lists = tokenized.select(
        size("terms").alias("n_terms"), combined_terms.alias("both")
    )
    exploded = term_lists.select(
        "n_terms", posexplode_outer("both").alias("at", "term")
    )
    total = expr("count_if(at < n_terms)")
    return exploded.groupBy("term").agg(
        total.alias("total"), (count("*") - total).alias("df")
    )


def count_ngrams(
    df: DataFrame, text_col: str, max_n: int, is_train: Column
) -> DataFrame:
    """Return the count ``tf`` and ``term_id`` per document and ``term`` seen in the training rows.

    Other columns are preserved. Terms are counted within each row to avoid a shuffle.
    """
    passthrough_cols = [name for name in df.columns if name != text_col]
    term_counts = inline(tally(ngrams(terms(col(text_col)), max_n))).alias("term", "tf")
    counts = materialize(df.select(*passthrough_cols, term_counts))
    vocabulary = build_sorted_vocabulary(counts.filter(is_train), "term").toDF(
        "term", "term_id"
    )
    return skew_aware_join(counts, vocabulary, ["term"])
