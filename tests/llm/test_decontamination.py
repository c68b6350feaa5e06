"""Tests for spaced-seed decontamination against a brute-force alignment search."""

import itertools
import random
from collections import Counter

import pytest

from riskglass.llm import queries
from riskglass.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from riskglass.sources.small import create_local_dataframe
from tests.comparison import run_sql
from tests.llm import samples
from tests.llm.samples import (
    BLANK_DOCS,
    collect_row_counts,
    documents,
    generate_text,
    replace_words,
)


def benchmark(spark, items):
    return create_local_dataframe(
        spark, items, "item_id bigint, text string"
    ).selectExpr("*", "1 AS tokens")


def brute_force_alignments(rows: list[tuple], items: list[tuple]) -> Counter:
    expected = Counter()
    for (doc_id, text), (item_id, item_text) in itertools.product(rows, items):
        doc_words, item_words = text.split(), item_text.split()
        for offset in range(-len(item_words), len(doc_words)):
            overlap = range(
                max(0, -offset), min(len(item_words), len(doc_words) - offset)
            )
            mismatches = {n for n in overlap if item_words[n] != doc_words[n + offset]}
            if starts := [
                n for n in overlap[:-12] if len(mismatches & set(range(n, n + 13))) <= 2
            ]:
                start, stop = starts[0], starts[-1] + 13
                n_substitutions = len(mismatches & set(range(start, stop)))
                expected[
                    doc_id,
                    item_id,
                    start + offset,
                    stop + offset,
                    start,
                    n_substitutions,
                ] += 1
    return expected


def test_overlaps_match_brute_force_alignments(spark, many_partitions):
    rng = random.Random(1)
    short_text = generate_text("short", 13)
    long_text = generate_text("long", 60)
    binary_texts = [" ".join(rng.choices("ab", k=30)) for _ in range(14)]
    items = list(enumerate([short_text, long_text, *binary_texts[:2]]))
    texts = [
        replace_words(short_text, pair) for pair in itertools.combinations(range(13), 2)
    ]
    texts += [replace_words(short_text, rng.sample(range(13), 3)) for _ in range(10)]
    for n in range(40):
        words = replace_words(long_text, rng.sample(range(60), n % 20)).split()[
            n % 7 : 60 - n % 11
        ]
        texts.append(
            " ".join([generate_text(n, n % 4), *words, generate_text(-n, n % 3)])
        )
    rows = list(enumerate(texts + binary_texts[2:]))
    overlaps_df = find_overlaps(documents(spark, rows), benchmark(spark, items))
    assert collect_row_counts(
        overlaps_df, *overlaps_df.drop("text_hash").columns
    ) == brute_force_alignments(rows, items)


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item_text = generate_text("item", 20)
    short_text = generate_text("brief", 9)
    tiny_text = generate_text("tiny", 7)
    items_df = benchmark(
        spark,
        [
            (1, item_text),
            (1, item_text),
            (None, short_text),
            (3, tiny_text),
            (4, None),
            (5, ""),
        ],
    )
    contaminated_rows = [
        *[(1, item_text.upper().replace(" ", ",\n"))] * 2,
        (2, f"{generate_text('long', 80_000)} {item_text}"),
        (None, f"so {short_text} so"),
    ]
    clean_rows = [
        (1, "same id"),
        (None, "no id"),
        (3, replace_words(short_text, [4])),
        (4, tiny_text),
        *BLANK_DOCS,
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    flagged_df = flag_contamination(
        docs_df.selectExpr("*", "'old' AS contaminated"), items_df
    )
    expected = [(*row, True, 1) for row in contaminated_rows] + [
        (*row, False, 0) for row in clean_rows
    ]
    assert collect_row_counts(
        flagged_df, "doc_id", "text", "contaminated", "n_overlaps"
    ) == Counter(expected)
    clean_df = drop_contaminated(docs_df, items_df)
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(clean_rows)
    samples.assert_other_columns_untouched(clean_df)


def test_empty_benchmark_drops_no_rows(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, generate_text(1, 30))]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss overlaps"):
        SpacedSeeds(masks=("1111111",))


def test_flags_verbatim_matches_in_sample_corpus(spark, medium_dir):
    query = "SELECT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    verbatim_ids = set(run_sql(query, medium_dir)["doc_id"].to_pylist())
    flags = queries.benchmark_contamination(spark, medium_dir).collect()
    flagged_ids = {row.doc_id for row in flags if row.contaminated}
    assert verbatim_ids <= flagged_ids and len(flagged_ids) < 1.3 * len(verbatim_ids)
