"""Test weak labeling, text augmentation and jittered upsampling. Inline texts are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest
import regex
from gristline.operators.augmentation import SYNONYM_EDITS, TextEditor
from gristline.plans.comments.augmentation import (
    EDIT_PROBABILITIES,
    augment_comments,
    comment_edits,
)
from gristline.plans.comments.labeling import label_model
from gristline.plans.loans.applications import CATEGORIES
from gristline.plans.loans.preparation import upsample_jitter
from gristline.sources.storage import read_document
from tests.support import assert_same_rows, read_table, records, values

VOTES = [[1, 1], [1, 0], [1, -1], [-1, -1]]
LEXICON_SCHEMA = "word string, pos string, synonym string"


@pytest.fixture
def planted_votes(table):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.6, 0.55])
    true_labels = rng.integers(2, size=(6_000, 1))
    votes = np.where(rng.random((6_000, 4)) < accuracies, true_labels, 1 - true_labels)
    votes[rng.random(votes.shape) < 0.2] = -1
    return table("votes array<int>", [(row,) for row in votes.tolist()]), accuracies


def test_weak_labels_mostly_match_ground_truth(spark, data_dir, out):
    result = label_model(spark, data_dir, out).toPandas()
    assert (
        result.weak_label == np.where(result.n_votes == 0, -1, result.p_spam > 0.5)
    ).all()
    comments = read_table(data_dir, "video_comments")
    labeled_pdf = result.merge(comments).query("n_votes > 0 and label >= 0")
    assert (labeled_pdf.weak_label == labeled_pdf.label).mean() >= 0.8
    assert spark.read.parquet(f"{out}/rule_reliability").count() == 10


def possible_edits(text, edit, lexicon, names):
    """Return the number of candidate tokens and every text the edit can produce."""
    tokens = regex.split(r"(\p{L}+)", text)
    pos_tag = {"change_person": "PERSON", "swap_adjectives": "ADJ", **SYNONYM_EDITS}[
        edit
    ]
    entries = {i: lexicon.get(tokens[i].lower()) for i in range(1, len(tokens), 2)}
    indices = [i for i, entry in entries.items() if entry and entry.pos == pos_tag]
    if edit == "change_person":
        replacements = (
            {i: name.capitalize() for i in indices if tokens[i] == original_name}
            for original_name in {tokens[i] for i in indices}
            for name in names - {original_name.lower()}
        )
    elif edit == "swap_adjectives":
        replacements = (
            {a: tokens[b], b: tokens[a]} for a in indices for b in indices if a < b
        )
    else:
        indices = [i for i in indices if entries[i].synonym is not None]
        indices = [i for i in indices if entries[i].synonym.lower() != entries[i].word]
        replacements = ({i: entries[i].synonym.replace("_", " ")} for i in indices)
    texts = (
        "".join(repl.get(i, token) for i, token in enumerate(tokens))
        for repl in replacements
    )
    return len(indices), texts


def test_applies_all_eligible_edits_and_preserves_other_text(spark, small_dir, out):
    lexicon = {
        entry.word: entry
        for entry in read_table(small_dir, "word_lexicon").itertuples()
    }
    names = {word for word, entry in lexicon.items() if entry.pos == "PERSON"}
    actual = {
        (r["comment_id"], r["edit"]): r
        for r in records(comment_edits(spark, small_dir, out))
    }
    for comment in read_table(small_dir, "video_comments").itertuples():
        for edit in EDIT_PROBABILITIES:
            n_candidates, texts = possible_edits(
                comment.text or "", edit, lexicon, names
            )
            if n_candidates > (edit == "swap_adjectives"):
                row = actual.pop((comment.comment_id, edit))
                assert row["n_candidates"] == n_candidates
                assert row["edited_text"] in texts
    assert not actual
    assert values(spark.read.parquet(f"{out}/edit_preview"), "edit", "edit") == sorted(
        EDIT_PROBABILITIES
    )


def assert_uniform(counts, n_choices):
    assert len(counts) == n_choices
    mean = counts.total() / n_choices
    assert all(abs(count - mean) < 5 * math.sqrt(mean) for count in counts.values())


def test_edit_sampling_is_uniform_and_independent_of_row_order(table):
    words = [(w, "ADJ", None) for w in "abcd"] + [
        (w, "PERSON", None) for w in ("al", "bo", "cy")
    ]
    editor = TextEditor(table(LEXICON_SCHEMA, words))
    df = table("id int, text string", [(i, "AL, Al: a b c d") for i in range(1_200)])
    edited_df = editor.all_edits(df, "id")
    assert_same_rows(editor.all_edits(df.repartition(7), "id"), edited_df)
    by_edit = edited_df.toPandas().groupby("edit").edited_text
    assert_uniform(Counter(by_edit.get_group("swap_adjectives")), 6)
    assert_uniform(Counter(by_edit.get_group("change_person")), 4)


def test_sampled_edits_apply_sequentially_with_given_probabilities(table):
    words = [("go", "VERB", "set_off"), ("off", "ADJ", "away")]
    df = table("id int, text string", [(i, "go!") for i in range(1_000)])
    edit_probs = {"verb_synonym": 0.5, "adjective_synonym": 0.5}
    augmented_df = TextEditor(table(LEXICON_SCHEMA, words)).augment(
        df, "id", edit_probs, 2, 2
    )
    actual = Counter(
        (row["text"], *row["edits"])
        for row in records(augmented_df.where("copy_no > 0"))
    )
    expected = {
        ("go!",): 500,
        ("set off!", "verb_synonym"): 1_000,
        ("set away!", *edit_probs): 500,
    }
    assert actual == pytest.approx(expected, abs=110)


def test_training_set_excludes_unedited_copies(spark, small_dir, out):
    comments = read_table(small_dir, "video_comments")[["comment_id", "text"]]
    result = (
        augment_comments(spark, small_dir, out)
        .toPandas()
        .merge(comments, on="comment_id")
    )
    assert len(result) == 3 * len(comments)
    unedited_pdf = result[result.edits.map(len) == 0]
    assert unedited_pdf.text_x.equals(unedited_pdf.text_y)
    assert (unedited_pdf.kept == (unedited_pdf.copy_no == 0)).all()
    assert (
        spark.read.parquet(f"{out}/training_set").count()
        == result.kept.sum()
        > len(comments)
    )


def test_upsample_jitter_matches_expected_noise_distribution(spark, data_dir, out):
    loans = read_table(data_dir, "loan_applications")
    jittered_pdf = (
        upsample_jitter(spark, data_dir, out).toPandas().merge(loans, on="loan_id")
    )
    assert len(jittered_pdf) == 3 * len(loans)
    assert set(read_document(spark, f"{out}/distinct_rows.json").values()) == {
        len(jittered_pdf)
    }
    expected_noise = {
        "person_age": (-0.5, 0.5),
        "person_emp_length": (-0.5, 0.5),
        "cb_person_cred_hist_length": (0.5, 0.5),
        "loan_percent_income": (0.0495, 0.02887),
        "person_income": (0, 10),
        "loan_amnt": (0, 5),
        "loan_int_rate": (0, 0.2),
    }
    for name, (mean, std) in expected_noise.items():
        noise = (jittered_pdf[f"{name}_x"] - jittered_pdf[f"{name}_y"]).dropna()
        assert len(noise) == 3 * np.isfinite(loans[name]).sum()
        assert (noise.mean(), noise.std()) == pytest.approx((mean, std), abs=0.04 * std)
    for name in CATEGORIES:
        non_null_pdf = jittered_pdf.dropna(subset=f"{name}_y")
        change_rate = (non_null_pdf[f"{name}_x"] != non_null_pdf[f"{name}_y"]).mean()
        assert change_rate == pytest.approx(
            0.1 * (1 - 1 / loans[name].nunique()), abs=0.012
        )
