"""Tests for substring deduplication against a brute-force n-gram lookup."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskglass.llm import queries, queries_sql
from riskglass.llm.automaton import build_automaton, find_maximal_matches
from riskglass.llm.substrings import ShardingConfig, remove_repeated_passages
from tests.comparison import assert_same_rows, run_sql
from tests.llm import samples
from tests.llm.samples import (
    BLANK_DOCS,
    collect_row_counts,
    documents,
    generate_text,
    replace_words,
    split_words,
)

WORDS = st.lists(st.integers(0, 2), max_size=25)


def repeated_positions(words: list, seen_ngrams: set[tuple], width: int) -> set[int]:
    starts = [
        n
        for n in range(len(words) - width + 1)
        if tuple(words[n : n + width]) in seen_ngrams
    ]
    return {start + offset for start in starts for offset in range(width)}


def windows(words: list, width: int) -> set[tuple]:
    return {tuple(words[n : n + width]) for n in range(len(words) - width + 1)}


def brute_force_deduplicate(rows: list[tuple], width: int) -> Counter:
    doc_ngrams = [
        (doc_id, windows(split_words(text), width))
        for doc_id, text in rows
        if doc_id is not None
    ]
    expected = Counter()
    for doc_id, text in rows:
        seen_ngrams = set().union(
            *[
                ngrams
                for other_id, ngrams in doc_ngrams
                if doc_id is not None and other_id < doc_id
            ]
        )
        removed_positions = repeated_positions(split_words(text), seen_ngrams, width)
        remaining_words = [
            word
            for n, word in enumerate(split_words(text))
            if n not in removed_positions
        ]
        expected[doc_id, " ".join(remaining_words), len(removed_positions)] += 1
    return expected


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(5)
    article = generate_text("article", 300)
    long_text = generate_text("long", 6000)
    boundary_words = generate_text("exact", 50).split()
    return [
        *[
            (100 - n, replace_words(article, rng.sample(range(0, 300, 30), 2)))
            for n in range(25)
        ],
        *[
            (
                200 + n,
                f"{generate_text(n % 7, 40)} {generate_text('hot', 35)} {generate_text(n % 5, 40)}",
            )
            for n in range(30)
        ],
        (300, " ".join(boundary_words)),
        (301, "\n".join(boundary_words)),
        (302, " ".join(boundary_words[1:])),
        (303, " ".join(boundary_words).upper()),
        (400, long_text),
        (401, replace_words(long_text[9000:], [700, 760, 3000])),
        (402, long_text),
        (500, "so " * 900),
        (501, "so " * 60),
        *[(600, f"{generate_text('own', 60)} {generate_text('own', 60)}")] * 2,
        (600, generate_text("own", 70)),
        (None, article),
        (None, generate_text("unowned", 60)),
        (700, generate_text("unowned", 60)),
        *BLANK_DOCS,
    ]


@pytest.mark.parametrize(
    "width, sharding",
    [
        (50, ShardingConfig()),
        (50, ShardingConfig(20, 3, 4, broadcast_shards=1)),
        (7, ShardingConfig(64, 8, 50, 0)),
    ],
    ids=["broadcast", "both ways", "shuffled"],
)
def test_deduplication_matches_brute_force(spark, many_partitions, width, sharding):
    rows = make_edge_case_rows()
    output_rows = remove_repeated_passages(
        documents(spark, rows), width, sharding
    ).collect()
    actual = Counter(
        (row.doc_id, " ".join(split_words(row.text)), row.n_removed)
        for row in output_rows
    )
    assert actual == brute_force_deduplicate(rows, width)


def test_preserves_whitespace_and_other_columns(spark):
    docs_df = documents(
        spark, [(1, "a b c"), (2, " x\ta  b\nc\n\ny a b c\n"), (3, None)]
    )
    deduplicated_df = remove_repeated_passages(
        docs_df.selectExpr("*", "'old' AS n_removed"), 3
    )
    assert collect_row_counts(deduplicated_df, "text", "n_removed") == Counter(
        [("a b c", 0), (" x\n\ny\n", 6), (None, 0)]
    )
    assert deduplicated_df.filter("doc_id = 2").first().removed_spans == [
        (1, 4),
        (5, 8),
    ]
    samples.assert_other_columns_untouched(deduplicated_df)


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_sql(spark, small_dir):
    actual = queries.repeated_passages(spark, small_dir).toArrow()
    assert_same_rows(actual, run_sql(queries_sql.REPEATED_PASSAGES, small_dir))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.tuples(st.integers(-2, 2), WORDS), max_size=4), WORDS, st.integers(1, 4)
)
def test_maximal_matches_use_only_earlier_documents(passages, words, width):
    seen_ngrams = set().union(
        *[windows(passage, width) for doc_id, passage in passages if doc_id < 1]
    )
    spans = find_maximal_matches(build_automaton(passages), words, 1, width)
    actual = {position for span in spans for position in range(*span)}
    assert actual == repeated_positions(words, seen_ngrams, width)
