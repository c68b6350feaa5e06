"""Tests for line-level quality rules and document-level text metrics."""

import random
from collections import Counter

import pytest

from riskglass.llm import queries, queries_sql
from riskglass.llm.corpus import read_table
from riskglass.llm.quality import LineRules, clean_lines, add_text_metrics
from tests.comparison import assert_same_rows, get_query_plan, run_sql
from tests.llm import samples
from tests.llm.samples import (
    BLANK_DOCS,
    collect_row_counts,
    documents,
    generate_text,
    split_words,
)

# Synthetic lines, each mapped to the rule it violates (None if valid).
LINES = {
    "Home | About | Prices | Contact": "navigation",
    "Shop > Garden > Tools.": "navigation",
    "  Read more…": "navigation",
    "This site uses cookies. See our Privacy Policy.": "boilerplate",
    "© 2020 Nobody. All rights reserved.": "boilerplate",
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "so### much$$$ noise***.": "punctuation",
    'They said "this is fine."': None,
    "A sentence ends. Then the text is cut o": None,
    "これは文です。": None,
    f"The privacy policy debate went on, {generate_text(1, 40)}.": None,
    f"Either a | b | c will do, {generate_text(2, 20)}.": None,
    " \r": None,
}


def counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_each_line_triggers_only_expected_rule(spark):
    for row in clean_lines(documents(spark, enumerate(LINES))).collect():
        violated_rules = [
            rule for rule in set(LINES.values()) if rule and row[f"n_{rule}_lines"]
        ]
        assert violated_rules == (
            [LINES[row.text]] if LINES[row.text] else []
        ), row.text


def test_rejects_documents_exceeding_max_loss(spark):
    rows = [
        (1, "Fine.\nmenu\n\nYes."),
        (2, "Fine.\nlosses"),
        (None, "Fine.\nlossy"),
        *BLANK_DOCS,
    ]
    docs_df = documents(spark, rows * 2).selectExpr("*", "'old' AS kept")
    cleaned_df = clean_lines(docs_df, LineRules(max_loss=0.5))
    actual = {
        row.doc_id: (row.clean_text, row.lost_share, row.kept)
        for row in cleaned_df.collect()
    }
    assert actual[1] == ("Fine.\n\nYes.", pytest.approx(4 / 13), True)
    assert (actual[2][2], actual[None][1:], actual[901]) == (
        False,
        (0.5, True),
        ("", 0, False),
    )
    assert cleaned_df.filter("kept").count() == 4 and cleaned_df.count() == 12
    samples.assert_other_columns_untouched(cleaned_df)


def test_text_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b ", "a\n", "é😀 ", "#\t", "\r\n", " ", "\x0b"]
    texts = ["".join(rng.choices(fragments[: 3 + n % 7], k=n)) for n in range(120)]
    texts += [
        None,
        "a " * 8,
        "a " * 9,
        f"{generate_text(1, 60_000)} {generate_text(1, 9000)}",
        "so " * 50_000,
    ]
    metrics_df = add_text_metrics(documents(spark, enumerate(texts)))
    actual = {row.doc_id: row[-6:] for row in metrics_df.collect()}
    assert actual == dict(enumerate(map(counts, texts)))


def test_empty_input_returns_empty_output(spark):
    assert clean_lines(add_text_metrics(documents(spark, []))).isEmpty()


def test_sample_corpus_matches_sql_and_labels(spark, medium_dir):
    quality_df = queries.quality_verdicts(spark, medium_dir)
    expected = run_sql(queries_sql.TEXT_METRICS, medium_dir)
    assert_same_rows(quality_df.select(*expected.schema.names).toArrow(), expected)
    labelled_df = quality_df.filter("NOT base_failed").join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98


def test_plan_has_no_shuffles_or_python_udfs(spark, small_dir):
    cleaned_df = clean_lines(
        add_text_metrics(read_table(spark, small_dir, "documents"))
    )
    assert "Exchange" not in get_query_plan(cleaned_df)
    samples.assert_no_python_udfs(cleaned_df)
