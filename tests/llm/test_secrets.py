"""Tests for the secret scanner. All credentials are fake or randomly generated."""

import hashlib
import random
import string

import pytest
from pyspark.sql import functions as F

from riskglass.llm.forest import fit_forest
from riskglass.llm.secrets import (
    Vocabulary,
    find_candidates,
    fit_secret_model,
    scan_secrets,
)
from riskglass.sources.small import create_local_dataframe
from tests.llm import samples
from tests.llm.samples import BLANK_DOCS, documents, generate_text

WORDS = "your secret goes here please replace this value with example sample".split()


def snippet(n: int) -> tuple[int, str, str, int]:
    """Return (id, text, path, label) for one candidate secret. Each case tests a different feature."""
    rng = random.Random(n)
    value = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 40))
    )
    placeholder = "".join(word.title() for word in rng.sample(WORDS, 5))
    line, path, label = [
        (f'apiToken = "{value}"', "app/settings.py", 1),
        (f"PASSWORD={value}", "deploy/live.env", 1),
        (f'apiToken = "{value}"', "tests/fixtures.py", 0),
        (f'checksum = "{value}"', "app/settings.py", 0),
        (f'apiToken = "{placeholder}"', "app/settings.py", 0),
        (f"PASSWORD={'x' * len(value)}", "deploy/live.env", 0),
    ][n % 6]
    return n, f"{' '.join(rng.sample(WORDS, 5))}\n{line}\n", path, label


def make_snippets_df(spark, doc_ids):
    schema = "doc_id bigint, text string, file string, label int"
    return create_local_dataframe(spark, map(snippet, doc_ids), schema)


@pytest.fixture(scope="module")
def model(spark):
    labelled_df = make_snippets_df(spark, range(360))
    findings_df = find_candidates(labelled_df, "file").join(
        labelled_df.select("doc_id", "label"), "doc_id"
    )
    edge_cases_df = create_local_dataframe(
        spark,
        [(None, 1), ("x" * 20, 0), ("y" * 20, None)],
        "candidate string, label int",
    )
    return fit_secret_model(
        findings_df.unionByName(edge_cases_df, allowMissingColumns=True)
    )


def test_distinguishes_secrets_from_false_positives_on_unseen_data(spark, model):
    findings_df = scan_secrets(
        make_snippets_df(spark, range(1000, 1180)), model, "file"
    )
    is_correct = [
        row.is_secret == snippet(row.doc_id)[3] for row in findings_df.collect()
    ]
    assert len(is_correct) == 180 and sum(is_correct) >= 176
    samples.assert_no_python_udfs(findings_df)


def test_span_offsets_match_candidates_in_edge_case_rows(spark, model):
    key, blob = "Zq8" * 8, "aB3/" * 30_000
    cases = {
        1: (
            f"{key} é😀 pass: 'p@ss!w0rd' and\n{key}==",
            [key, "p@ss!w0rd", f"{key}=="],
        ),
        2: (f"{generate_text(1, 50_000)} {blob} short=abc {key}", [blob, key]),
        None: (key, [key]),
    }
    rows = [(doc_id, text) for doc_id, (text, _) in cases.items()] * 2 + BLANK_DOCS
    docs_df = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS path", "1 AS candidate"
    )
    findings = scan_secrets(docs_df, model, "path").orderBy("start").collect()
    assert len(findings) == 6
    for doc_id, (text, expected) in cases.items():
        doc_findings = [row for row in findings if row.doc_id == doc_id]
        assert [text[row.start : row.end] for row in doc_findings] == expected
        assert (
            doc_findings[0].fingerprint
            == hashlib.sha256(expected[0].encode()).hexdigest()
        )
    assert scan_secrets(documents(spark, []), model).isEmpty()


def test_computes_expected_feature_values(spark):
    vocabulary = Vocabulary(
        ["your", "our", "keyhole", "hole"], {("before", True): ["token", "far"]}
    )
    schema = "candidate string, before string, after string, path string"
    finding_df = create_local_dataframe(
        spark, [("YourKEYHOLE_77", "far\nmyToken = '", "", "")], schema
    )
    features = finding_df.withColumns(vocabulary.features()).first()
    assert (features.n_chars, features.alarming_before, features.assigned) == (14, 1, 1)
    assert (features.coverage, features.transitions) == pytest.approx((11 / 14, 4 / 14))


def test_empty_training_set_flags_every_candidate_as_secret(spark):
    empty_df = find_candidates(documents(spark, [])).withColumn("label", F.lit(1))
    findings = scan_secrets(
        make_snippets_df(spark, range(6)), fit_secret_model(empty_df)
    ).collect()
    assert [row.is_secret for row in findings] == [True] * 6


def test_forest_sql_expression_captures_feature_interaction(spark):
    features_df = spark.range(400).selectExpr(
        "id % 20 - 10 AS a", "(id div 20) / 1e6 AS b"
    )
    labelled_df = features_df.selectExpr("*", "double(a < -2 AND b > 7.5e-6) AS label")
    score_expr = fit_forest(labelled_df, ["a", "b"], trees=9, max_depth=4)
    assert labelled_df.filter(f"round({score_expr}) != label").isEmpty()
