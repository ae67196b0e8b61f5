"""End-to-end tests for the corpus jobs and pipeline."""

import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gristline.llm import bpe, jobs, sql
from gristline.llm.language_model import TrigramModel
from gristline.llm.license_notices import common_notices
from gristline.sources.tables import load_table
from tests.llm.conftest import preserves_extra_columns, random_text, tokenizer_path
from tests.llm.test_licenses import brute_force_license_matches
from tests.llm.test_pii import reference_spans
from tests.llm.test_repeats import reference_removal_masks
from tests.llm.test_tokenizing import TIKTOKEN_FILE, tiktoken_encoding
from tests.support import assert_same_rows, read_table, records, run_duckdb_query


@pytest.fixture(scope="module")
def texts(small_dir):
    return read_table(small_dir, "documents").set_index("doc_id").text.to_dict()


def index_by_doc_id(df, texts):
    rows = records(df)
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize(
    "job, query",
    [
        (jobs.jaccard_links, sql.JACCARD_LINKS),
        (jobs.quality_verdicts, sql.QUALITY_VERDICTS),
        (jobs.nearest_neighbours, sql.NEAREST_NEIGHBOURS),
    ],
    ids=["links", "quality", "neighbours"],
)
def test_job_matches_reference_sql(spark, data_dir, job, query):
    assert_same_rows(job(spark, data_dir), run_duckdb_query(query, data_dir))


def test_unigram_scores_match_reference_sql(spark, small_dir):
    documents = load_table(spark, small_dir, "documents")
    scores = TrigramModel.fit(documents).score(documents).drop("n_known", "score")
    assert_same_rows(scores, run_duckdb_query(sql.UNIGRAM_SCORES, small_dir))


def test_model_beats_baseline_on_held_out_documents(spark, data_dir):
    scores = jobs.language_model_scores(spark, data_dir).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 7 == 2 for i in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )


def test_quality_rules_agree_with_labels(spark, data_dir):
    verdicts = jobs.quality_verdicts(spark, data_dir).where("n_words >= 50").toPandas()
    labelled = verdicts.merge(read_table(data_dir, "labels"))
    assert (labelled.kept == labelled.quality).mean() > 0.99


def test_pii_spans_match_reference(spark, small_dir, texts):
    for doc_id, row in index_by_doc_id(
        jobs.personal_data(spark, small_dir), texts
    ).items():
        expected = ",".join(
            "%s:%d:%d" % span for span in reference_spans(texts[doc_id])
        )
        assert row["base_sha256"] == sha256(expected.encode()).hexdigest()
        assert row["spans"].startswith(expected) and row["n_email"] == expected.count(
            "email"
        )


def test_token_digests_and_counts(spark, small_dir, texts):
    encoding = tiktoken_encoding(
        bpe.parse_ranks(Path(tokenizer_path(TIKTOKEN_FILE)).read_bytes())
    )
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    counts = index_by_doc_id(jobs.token_counts(spark, small_dir), texts)
    for doc_id, row in index_by_doc_id(
        jobs.bpe_round_trip(spark, small_dir), texts
    ).items():
        data, n_tokens = texts[doc_id].encode(), len(tokenizer.encode(texts[doc_id]))
        ids = np.array(encoding.encode_ordinary(texts[doc_id]), "<u4")
        assert list(row.values())[1:] == [
            len(ids),
            *(sha256(x).hexdigest() for x in (ids, data)),
        ]
        assert list(counts[doc_id].values())[1:] == [
            len(data),
            n_tokens,
            n_tokens > 1_024,
        ]


def test_packing_uses_near_minimum_sequence_count(spark, data_dir):
    sizes = (
        jobs.packed_pieces(spark, data_dir)
        .toPandas()
        .groupby("sequence_id")
        .length.sum()
    )
    assert sizes.max() == 4_096 and len(sizes) <= sizes.sum() // 4_096 + 2


def test_repeated_passage_stats_match_reference(spark, small_dir, texts):
    actual = index_by_doc_id(jobs.repeated_passages(spark, small_dir), texts)
    for doc_id, _, data, mask in reference_removal_masks(list(texts.items()), 50):
        digest = sha256(
            bytes(byte for byte, removed in zip(data, mask) if not removed)
        ).hexdigest()
        n_spans = (b"\0" + mask).count(b"\0\1")
        assert list(actual[doc_id].values())[1:] == [
            len(data),
            sum(mask),
            n_spans,
            digest,
        ]


def test_license_scan_matches_brute_force(spark, small_dir, texts):
    actual = index_by_doc_id(jobs.license_scan(spark, small_dir), texts)
    assert any(row["n_licenses"] for row in actual.values())
    for doc_id, row in actual.items():
        expected = brute_force_license_matches(texts[doc_id], common_notices())
        assert set(row["licenses"].split(",")) - {""} == set(expected)


def test_pipeline_applies_every_stage(spark, corpus, tmp_path, out):
    # The email address is synthetic.
    first = random_text(1, 200)
    second = random_text(2, 80)
    third = random_text(3, 5_000)
    rows = [first, None, "too short", first + " more", second + "|" + first[:400]]
    rows += [f"{third} write to a@b.example", (0, first), (None, random_text(4, 60))]
    documents = corpus(rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = records(corpus_pipeline.run(spark, str(tmp_path), out))

    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.count() for df in stage_dfs] == [6, 4, 4, 4]
    assert all(df.dtypes == documents.dtypes for df in stage_dfs)
    cleaned = records(stage_dfs[-1])
    expected = {
        0: first,
        4: second + "|",
        5: f"{third} write to [EMAIL]",
        None: random_text(4, 60),
    }
    assert {row["doc_id"]: row["text"] for row in cleaned} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in cleaned)
    assert preserves_extra_columns(cleaned)

    tokenizer = Tokenizer.from_file(tokenizer_path(corpus_pipeline.TOKENIZER_FILE))
    for doc_id, text in expected.items():
        doc_pieces = sorted(
            (r["piece"], r["token_ids"]) for r in pieces if r["doc_id"] == doc_id
        )
        ids = np.frombuffer(
            b"".join(token_bytes for _, token_bytes in doc_pieces), "<u4"
        ).tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_pipeline_handles_empty_input(spark, corpus, tmp_path):
    corpus([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_stages_preserve_extra_columns_of_any_type(spark, corpus):
    extras = """named_struct('x', array(1.5D, NULL)) nested; map('a', 1) pairs; 1.25 price;
        timestamp'2024-03-10 02:30:00' seen; timestamp_ntz'2024-03-10 02:30:00' noted;
        date'2024-01-01' day; X'FF00' raw; string(NULL) absent""".split(
        ";"
    )
    documents = corpus([random_text(1, 60), random_text(2, 60)]).selectExpr(
        "doc_id", "text", *extras
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert_same_rows(stage(spark, documents, ""), documents)
