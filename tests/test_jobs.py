"""Test multi-step jobs: outputs, idempotency and recovery after interruption."""

import random
from collections import Counter

import numpy as np
import pytest

from riskglass import cli
from riskglass.jobs import publishing
from riskglass.jobs.loading import load_extracts
from riskglass.jobs.modelling import run_workflow
from riskglass.plans import attribution, curves, fitting, preparation, scoring
from riskglass.plans.attribution_sql import CONTRIBUTIONS_BACKFILL
from riskglass.plans.preparation_sql import READ_CSV
from riskglass.plans.scoring_sql import SCORES_UPSERT
from riskglass.sources.csv import infer_column_types, read_lines
from riskglass.sources.folders import Folder
from riskglass.sources.tables import Table
from tests import books, brute_force
from tests.brute_force import collect_rows
from tests.comparison import assert_same_rows, run_sql, get_reference_sql


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Interrupt the job once, after writing the n-th table's data files but before its manifest."""
    commits = []
    original_write_text = Folder.write_text

    def inject_failure(n: int) -> list[str]:
        def write_or_fail(folder: Folder, name: str, text: str) -> None:
            commits.append(folder.path)
            if len(commits) == n:
                raise InterruptedError
            original_write_text(folder, name, text)

        monkeypatch.setattr(Folder, "write_text", write_or_fail)
        return commits

    return inject_failure


def test_every_line_is_loaded_or_quarantined_on_every_run(spark, odd, tmp_path, output):
    lines = collect_rows(odd.table("credit_csv"))
    input_dir = books.write_csv_files(tmp_path / "in", lines)
    extracts = {
        name: read_lines(spark, f"{input_dir}/{name}") for name in ("train", "test")
    }
    expected = Counter(
        row["folder"] for row in lines if row["line_text"] not in ("", books.CSV_HEADER)
    )
    for _ in range(2):
        loaded_counts = {
            name: df.count() for name, df in load_extracts(extracts, output).items()
        }
        quarantined = Table(output / "quarantine").read().collect()
        assert (
            Counter(loaded_counts) + Counter(row.folder for row in quarantined)
            == expected
        )
        assert Counter(row.file_name for row in quarantined) == {
            "b +1%.csv": 12,
            "c.csv": 1,
        }


def test_fuzzed_csv_parsing_matches_reference_sql(spark, tmp_path):
    # The lines are synthetic and deliberately corrupted.
    rng, lines = random.Random(9), []
    tokens = [
        '"',
        '""',
        ",",
        " ",
        "\\",
        "-",
        "+",
        ".",
        "e",
        "9" * 9,
        "#",
        "\t",
        "\0",
        "é",
        "٣",
        "",
    ]
    tokens.append("\uffff")
    for id in range(4000):
        branch = "".join(rng.choices(tokens, k=rng.randrange(4)))
        account = {
            "id": id,
            books.TARGET: 1,
            **books.random_record(rng),
            "branch": branch,
        }
        line = books.csv_line(account)
        offset = rng.randrange(len(line) + 1)
        lines.append(
            line[:offset] + rng.choice(tokens) + line[offset + rng.randrange(2) :]
        )
    rows = [
        {
            "file_name": f"{i // 20}.csv",
            "line_no": line_no,
            "folder": "train",
            "line_text": text,
        }
        for i in range(0, len(lines), 20)
        for line_no, text in enumerate([books.CSV_HEADER, *lines[i : i + 20]], start=1)
    ]
    data_dir = books.write_dataset(tmp_path, {"credit_csv": rows})
    for query in preparation.load_credit_files, preparation.read_csv:
        expected = run_sql(get_reference_sql(query), data_dir)
        assert len(expected) > 500
        assert_same_rows(query(spark, data_dir).toArrow(), expected)


def test_column_types_are_inferred_from_csv_files(spark, odd, odd_dir, tmp_path):
    input_dir = books.write_csv_files(tmp_path, collect_rows(odd.table("credit_csv")))
    types_df = infer_column_types(read_lines(spark, input_dir))
    assert_same_rows(types_df.toArrow(), run_sql(READ_CSV, odd_dir))


def test_modelling_workflow_end_to_end(spark, medium, tmp_path, output):
    input_dir = books.write_csv_files(
        tmp_path / "in", collect_rows(medium.table("credit_csv"))
    )
    result = (
        run_workflow(f"{input_dir}/train", f"{input_dir}/test", output)
        .toArrow()
        .to_pandas()
    )
    tables = {name: Table(output / name).read() for name in output.names()}
    counts = {name: df.count() for name, df in tables.items()}
    assert (
        counts["test"]
        == counts["gbm_predictions"]
        == counts["glm_predictions"]
        == len(result) / 2
    )
    assert (counts["split_sizes"], counts["metrics"], counts["importance"]) == (
        3,
        4,
        16,
    )
    assert counts["contributions"] == counts["test"] and counts["surrogate_nodes"] > 3
    assert (
        tables["curves"]
        .dropna(subset="ice_response")
        .select("model")
        .distinct()
        .count()
        == 2
    )

    test_df = tables["test"].where("default_payment_next_month IN (0, 1)")
    stored_auc = brute_force.auc(
        *zip(*test_df.select(medium.gbm.p1(), test_df.columns[-1]).collect())
    )
    for _, model_scores in result.dropna(subset="label").groupby("model"):
        assert brute_force.auc(model_scores.p1, model_scores.label) >= stored_auc - 0.04
    gbm_rows = result[result.model == "gbm"]
    assert np.abs(gbm_rows.p1 - gbm_rows.rebuilt_p1).max() < 1e-9
    assert np.allclose(
        gbm_rows.surrogate_p, gbm_rows.groupby("surrogate_p").p1.transform("mean")
    )
    assert gbm_rows[gbm_rows.p1 > 0.5].top_reason.mode()[0] == "pay_0"
    assert result[result.model == "glm"].top_reason.isna().all()


@pytest.mark.parametrize(
    "query", [fitting.gbm_train_score_publish, fitting.glm_train_score_publish]
)
def test_published_predictions_ignore_test_labels(spark, odd_dir, tmp_path, query):
    tables = books.make_edge_case_tables()
    tables["credit_test"] = [row | {books.TARGET: 1} for row in tables["credit_test"]]
    original, relabelled = (
        query(spark, data_dir).drop("label").toArrow()
        for data_dir in (odd_dir, books.write_dataset(tmp_path, tables))
    )
    assert len(original.drop_null()) == len(tables["credit_test"])
    assert_same_rows(original, relabelled)


def test_trained_model_predicts_higher_risk_with_arrears(spark, small, small_dir):
    curve = {
        row.pay_0: row
        for row in fitting.gbm_train_pay_0_curves(spark, small_dir).collect()
    }
    assert set(curve) == {row.pay_0 for row in small.accounts.select("pay_0").collect()}
    assert curve[2].mean_response > curve[0].mean_response + 0.1


def test_republishing_model_overwrites_only_its_rows(spark, odd, output):
    session = spark.newSession()

    def count_rows_by_model() -> dict:
        by_name = session.sql(
            "SELECT model, count(*) FROM published_scores GROUP BY 1"
        ).collect()
        by_path = session.read.parquet(output.path).groupBy("model").count().collect()
        assert dict(by_name) == dict(by_path)
        return dict(by_name)

    n = odd.requests.count()
    publishing.publish_scores(odd.requests, odd.models, output)
    assert count_rows_by_model() == {"gbm": n, "glm": n}
    publishing.publish_scores(
        odd.requests.where("request_id < 3"), {"glm": odd.glm}, output
    )
    assert count_rows_by_model() == {"gbm": n, "glm": 2}


@pytest.mark.parametrize(
    "query, statement",
    [
        (scoring.scores_upsert, SCORES_UPSERT),
        (attribution.contributions_backfill, CONTRIBUTIONS_BACKFILL),
    ],
    ids=["upsert", "backfill"],
)
def test_restart_reprocesses_only_uncommitted_month(
    spark, odd_dir, output, stop_at_commit, query, statement
):
    commits = stop_at_commit(3)
    with pytest.raises(InterruptedError):
        query(spark, odd_dir, output.path)
    assert_same_rows(
        query(spark, odd_dir, output.path).toArrow(), run_sql(statement, odd_dir)
    )
    attempts_with_restart = len(commits)
    query(spark, odd_dir, output.path)
    assert len(commits) == attempts_with_restart
    query(spark, odd_dir)
    assert len(commits) - attempts_with_restart == attempts_with_restart - 1


def test_upsert_handles_late_data_and_out_of_order_months(spark, odd, odd_dir, output):
    recent_df = odd.deliveries.where("request_id > 1090 AND received_at > '2025-02-01'")
    publishing.maintain_scores(
        odd.accounts, recent_df, odd.gbm, Table(output / "current_scores")
    )
    result_df = scoring.scores_upsert(spark, odd_dir, output.path)
    assert_same_rows(result_df.toArrow(), run_sql(SCORES_UPSERT, odd_dir))


def test_every_ticket_is_answered_or_reported_with_cause(spark, odd, odd_dir, output):
    ice_rows = curves.ice_on_request(spark, odd_dir, output.path).collect()
    answered_ids = {row.ticket_id for row in ice_rows}
    unanswered = Table(output / "unanswered_tickets").read().collect()
    ticket_ids = sorted([*answered_ids, *(row.ticket_id for row in unanswered)])
    assert ticket_ids == list(range(odd.table("explain_tickets").count()))
    assert len({row.cause for row in unanswered}) == 4


def test_cli_lists_and_runs_queries(spark, odd_dir, output, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.get_query_catalog())
    cli.main(["run", "turn_down_notices", "--data", odd_dir, "--output", output.path])
    assert "n_reasons" in capsys.readouterr().out
    assert output.names() == ["notices", "turn_down_notices"]


def test_cli_scores_files_with_saved_models(
    spark, odd, odd_dir, tmp_path, output, capsys
):
    input_dir = books.write_csv_files(
        tmp_path / "in", collect_rows(odd.table("credit_csv"))
    )
    saved_model_args = [
        f"{name}={Table(output / name).write(model.to_table(spark)).folder.path}"
        for name, model in odd.models.items()
    ]
    cli_outputs = []
    for folder, models in ("stored", odd.models), ("saved", saved_model_args):
        path_args = [
            "--data",
            odd_dir,
            "--inbox",
            input_dir,
            "--output",
            (output / folder).path,
        ]
        cli.main(["watch", *path_args, "--show", "1000", "--models", *models])
        cli_outputs.append(sorted(capsys.readouterr().out.splitlines()))
    assert cli_outputs[0] == cli_outputs[1] and len(cli_outputs[0]) > 300
