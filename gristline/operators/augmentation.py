"""Training data augmentation through text edits and noise injection."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    initcap,
    least,
    length,
    lit,
    lower,
    nullif,
    overlay,
    posexplode,
    regexp_replace,
    sequence,
    split,
    struct,
    translate,
    when,
)

from gristline.functions.columns import column
from gristline.functions.randomness import (
    DEFAULT_SEED,
    random_bits,
    standard_normal,
    uniform,
    uniform_integer,
    weighted_choice,
)
from gristline.functions.text import LETTER, LETTER_RUN, letter_tokens
from gristline.operators.joins import skew_aware_join
from gristline.operators.vocabulary import build_sorted_vocabulary
from gristline.session import parallel_map
from gristline.sources.storage import materialize

CHANGE_PERSON = "change_person"
SWAP_ADJECTIVES = "swap_adjectives"
# Part-of-speech tag targeted by each synonym edit.
SYNONYM_EDITS = {
    "verb_synonym": "VERB",
    "noun_synonym": "NOUN",
    "adjective_synonym": "ADJ",
}

Noise = Callable[[int, Column], Column]


class TextEditor:
    """Edits the ``text`` column using a lexicon of part-of-speech tags, names and synonyms."""

    def __init__(self, lexicon: DataFrame, seed: int = DEFAULT_SEED) -> None:
        self.seed = seed
        pos_tag = col("pos")
        has_synonym = lower("synonym") != col("word")
        conditions = {
            CHANGE_PERSON: pos_tag == "PERSON",
            SWAP_ADJECTIVES: pos_tag == "ADJ",
            **{
                edit: (pos_tag == pos) & has_synonym
                for edit, pos in SYNONYM_EDITS.items()
            },
        }
        edits = array(
            *[when(condition, edit) for edit, condition in conditions.items()]
        )
        self.candidates = lexicon.select(
            "word",
            translate("synonym", "_", " ").alias("synonym"),
            explode(edits).alias("edit"),
        ).filter("edit IS NOT NULL")
        self.names = build_sorted_vocabulary(
            lexicon.filter(conditions[CHANGE_PERSON]), "word"
        )
        self.n_names, self.last_name = self.names.agg(count("*"), F.max("word")).first()

    def all_edits(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row per text and applicable ``edit``, with ``n_candidates`` and ``edited_text``."""
        targets_df = self._targets(df, [key], ["word"], lit(0))
        return _with_tokens_and_gaps(df.join(targets_df, key)).select(
            *df.columns, "edit", "n_candidates", _rebuild_text().alias("edited_text")
        )

    def augment(
        self,
        df: DataFrame,
        key: str,
        edit_probs: Mapping[str, float],
        n_copies: int,
        n_edits: int,
    ) -> DataFrame:
        """Return each original row as copy 0, plus copies with a random sequence of edits.

        Applied edits are listed in ``edits``. Edits not applicable to the current text are skipped.
        """
        keys = [key, "copy_no"]
        original_df = df.withColumn("edits", array().cast("array<string>"))
        copies_df = original_df.withColumn(
            "copy_no", explode(sequence(lit(1), lit(n_copies)))
        )
        for iteration in map(lit, range(n_edits)):
            sampled_df = copies_df.withColumn(
                "edit", weighted_choice(edit_probs, self.seed, *keys, iteration)
            )
            targets_df = self._targets(sampled_df, keys, ["word", "edit"], iteration)
            has_edit = col("edit").isNotNull()
            edited_df = _with_tokens_and_gaps(
                copies_df.join(targets_df, keys, "left")
            ).withColumns(
                {
                    "text": when(has_edit, _rebuild_text()).otherwise(col("text")),
                    "edits": array_compact(concat("edits", array("edit"))),
                }
            )
            copies_df = materialize(edited_df.select(*copies_df.columns))
        return original_df.withColumn("copy_no", lit(0)).unionByName(copies_df)

    def _targets(
        self,
        df: DataFrame,
        keys: Sequence[str],
        join_keys: Sequence[str],
        iteration: Column,
    ) -> DataFrame:
        """Select the token positions and replacement word for each text and applicable edit."""
        tokens_df = df.select(
            *keys,
            *join_keys[1:],
            posexplode(letter_tokens(col("text"))).alias("at", "word"),
        ).withColumn("word", lower("word"))
        random_key = random_bits(self.seed, *keys, iteration, "edit", "at")
        candidate = struct(random_key.alias("draw"), "at", "word", "synonym")
        # Taking the min and max of independent random keys samples two candidates uniformly.
        selected_df = (
            skew_aware_join(tokens_df, self.candidates, join_keys)
            .groupBy(*keys, "edit")
            .agg(
                count("*").cast("int").alias("n_candidates"),
                F.min(candidate).alias("first"),
                F.max(candidate).alias("second"),
            )
            .filter((col("edit") != SWAP_ADJECTIVES) | (col("n_candidates") > 1))
            .filter((col("edit") != CHANGE_PERSON) | lit(self.n_names > 1))
        )

        # Sample from all names but the last, which is the fallback if the original name is sampled.
        name_id = uniform_integer(
            max(self.n_names - 1, 1), self.seed, col("first.draw")
        )
        names_df = self.names.toDF("_name", "_name_id")
        joined_df = skew_aware_join(
            selected_df.withColumn("_name_id", name_id), names_df, ["_name_id"], "left"
        )
        new_name = coalesce(nullif("_name", "first.word"), lit(self.last_name))
        replacement = when(col("edit") == CHANGE_PERSON, initcap(new_name))
        return joined_df.select(
            *keys,
            "edit",
            "n_candidates",
            col("first.at").alias("_first_at"),
            col("second.at").alias("_second_at"),
            replacement.otherwise(col("first.synonym")).alias("_replacement"),
        )


def _with_tokens_and_gaps(df: DataFrame) -> DataFrame:
    """Tokenize ``text`` into ``_tokens``, with the surrounding separators in ``_gaps``."""
    text = col("text")
    return df.withColumns(
        {"_tokens": letter_tokens(text), "_gaps": split(text, LETTER_RUN)}
    )


def _rebuild_text() -> Column:
    """Return the text with the selected tokens replaced and all separators preserved."""
    text = col("text")
    tokens = col("_tokens")
    replacement = col("_replacement")

    def replace_token(source: Column, idx: Column, word: Column) -> Column:
        prefix_parts = concat(F.slice("_gaps", 1, idx + 1), F.slice(tokens, 1, idx))
        return overlay(
            source, word, length(array_join(prefix_parts, "")) + 1, length(tokens[idx])
        )

    target_idx = col("_first_at")
    left = least(target_idx, "_second_at")
    right = greatest(target_idx, "_second_at")
    # Replace the later token first so the earlier token's offset stays valid.
    swapped = replace_token(
        replace_token(text, right, tokens[left]), left, tokens[right]
    )
    word_pattern = concat(
        lit(rf"(?<!{LETTER})"), tokens[target_idx], lit(rf"(?!{LETTER})")
    )
    escaped_replacement = regexp_replace(replacement, r"[\\$]", r"\\$0")
    return (
        when(
            col("edit") == CHANGE_PERSON,
            regexp_replace(text, word_pattern, escaped_replacement),
        )
        .when(col("edit") == SWAP_ADJECTIVES, swapped)
        .otherwise(replace_token(text, target_idx, replacement))
    )


def stepped_noise(start: float, n_steps: int, step: float = 1.0) -> Noise:
    """Return a noise function that samples uniformly from ``start``, ``start + step``, etc."""
    return lambda seed, random_key: start + step * uniform_integer(
        n_steps, seed, random_key
    )


def normal_noise(std: float) -> Noise:
    """Return a zero-mean Gaussian noise function."""
    return lambda seed, random_key: std * standard_normal(seed, random_key)


def jitter(
    df: DataFrame,
    keys: Sequence[str],
    noise: Mapping[str, Noise],
    categorical_cols: Sequence[str],
    resample_prob: float,
    domain_df: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add independent noise to numeric columns and randomly resample categories from ``domain_df``."""
    columns = df.columns

    def make_random_key(*salts: str) -> Column:
        return random_bits(seed, *keys, *map(lit, salts))

    def build_domain(name: str) -> tuple[DataFrame, int]:
        vocab_df = build_sorted_vocabulary(domain_df, name)
        return vocab_df.toDF("_redrawn", "_id"), vocab_df.count()

    df = df.withColumns(
        {
            name: column(name) + noise_fn(seed, make_random_key(name))
            for name, noise_fn in noise.items()
        }
    )
    domains = parallel_map(df.sparkSession, build_domain, categorical_cols)
    for name, (vocab_df, size) in zip(categorical_cols, domains):
        is_resampled = uniform(seed, make_random_key(name, "whether")) < resample_prob
        value_id = when(
            is_resampled,
            uniform_integer(max(size, 1), seed, make_random_key(name, "which")),
        )
        joined_df = skew_aware_join(
            df.withColumn("_id", value_id), vocab_df, ["_id"], "left"
        )
        df = joined_df.withColumn(name, coalesce("_redrawn", column(name))).drop(
            "_redrawn", "_id"
        )
    return df.select(*map(column, columns))
