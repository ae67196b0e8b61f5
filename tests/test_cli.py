"""Tests that the CLI exposes every job and its arguments."""

from gristline.cli import build_parser, main
from gristline.plans import all_jobs


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_option_types_are_inferred_from_job_signature():
    arguments = "stream_pack_tokens --landing-dir a --vocabulary-path b --unknown-id 3 --no-ended"
    options = build_parser().parse_args(arguments.split())
    assert (options.unknown_id, options.ended, options.n_shards) == (3, False, 4)


def test_main_writes_job_result(spark, small_dir, out, monkeypatch):
    monkeypatch.setattr("gristline.cli.build_session", lambda _: spark)
    main(["longest_trips", "--data-dir", small_dir, "--n-trips", "3", "--result", out])
    assert spark.read.parquet(out).count() == 3
