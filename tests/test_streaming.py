"""Test that streaming results match batch results with out-of-order input and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskglass.jobs.loading import parse_accounts
from riskglass.operators.scoring import score_models_wide
from riskglass.plans import streams
from riskglass.sources.csv import stream_lines
from riskglass.sources.tables import Table
from riskglass.streaming import decisions
from riskglass.streaming.sinks import STATE_SETTINGS
from tests import books
from tests.comparison import assert_same_rows, run_sql, get_reference_sql

APPEND_STREAMS = [streams.stream_score_requests, streams.stream_reason_codes]
UPSERT_STREAMS = [
    streams.stream_latest_scores,
    streams.stream_daily_segments,
    streams.stream_outcome_metrics,
    streams.stream_partial_dependence,
]


def write_micro_batches(folder: Path, num_batches: int):
    """Write the edge-case requests and outcomes in random batches, yielding the path after each."""
    tables = books.make_edge_case_tables()
    rng = random.Random(4)
    stream_tables = {
        name: tables.pop(name) for name in ("score_requests", "request_outcomes")
    }
    books.write_dataset(folder, tables)
    for rows in stream_tables.values():
        rng.shuffle(rows)
    for batch_id in range(num_batches):
        batch = {
            name: rows[batch_id::num_batches] for name, rows in stream_tables.items()
        }
        yield books.write_dataset(folder, batch, part=f"instalment-{batch_id}")


@pytest.mark.parametrize("query", APPEND_STREAMS + UPSERT_STREAMS)
def test_result_matches_reference_sql_after_each_micro_batch(
    spark, tmp_path, output, query
):
    for data_dir in write_micro_batches(tmp_path / "book", 3):
        actual = query(spark, data_dir, output.path).toArrow()
        assert_same_rows(actual, run_sql(get_reference_sql(query), data_dir))
    assert_same_rows(query(spark, data_dir, output.path).toArrow(), actual)
    assert (
        "RocksDB" in next(Path(output.path).glob("*/checkpoint/offsets/0")).read_text()
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


@pytest.mark.parametrize(
    "query", [streams.stream_latest_scores, streams.stream_outcome_metrics]
)
def test_batch_replay_after_crash_is_idempotent(
    spark, tmp_path, output, monkeypatch, query
):
    original_upsert = Table.upsert
    batches = write_micro_batches(tmp_path / "book", 2)
    query(spark, next(batches), output.path)
    data_dir = next(batches)

    def crash_after_writing(*args):
        original_upsert(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "upsert", crash_after_writing)
        query(spark, data_dir, output.path)
    actual = query(spark, data_dir, output.path).toArrow()
    assert_same_rows(actual, run_sql(get_reference_sql(query), data_dir))


def test_each_input_file_is_scored_exactly_once(spark, odd, tmp_path, output):
    lines = books.make_edge_case_tables()["credit_csv"]
    for folder in ("test", "train", "nothing new"):
        new_lines = [line for line in lines if line["folder"] == folder]
        input_dir = books.write_csv_files(tmp_path / "inbox", new_lines)
        ingested = decisions.score_files(
            stream_lines(spark, input_dir), odd.models, output
        ).catch_up()

    parsed_df = parse_accounts(odd.table("credit_csv"))
    scored_df = score_models_wide(parsed_df.filter("well_formed"), odd.models)
    for actual, expected in [
        (decisions.get_scored_lines(ingested), scored_df),
        (
            decisions.get_quarantined_lines(ingested),
            parsed_df.filter("NOT well_formed"),
        ),
    ]:
        assert_same_rows(actual.toArrow(), expected.select(*actual.columns).toArrow())
