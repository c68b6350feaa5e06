"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from riskglass.llm import queries, queries_sql
from riskglass.llm.components import connected_components
from riskglass.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from riskglass.llm.overlaps import count_overlaps
from riskglass.llm.scratch import ScratchSpace
from riskglass.sources.small import create_local_dataframe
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


def brute_force_similar_pairs(
    rows: list[tuple], threshold: Fraction, shingle_size: int
) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    expected = Counter()
    for i, (doc_id, _) in enumerate(rows):
        component = [i]
        for j in component:
            component += set(adjacency[j]) - set(component)
        component_id = min(
            (rows[j][0] for j in component if rows[j][0] is not None), default=None
        )
        expected[doc_id, len(shingle_sets[i]), component_id, len(adjacency[i])] += 1
    return expected


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(3)
    article = generate_text("article", 120)
    long_text = generate_text("long", 30_000)
    chain_words = generate_text("chain", 400).split()
    boundary_words = generate_text("edge", 14).split()
    near_duplicates = [
        (100 + n, replace_words(article, rng.sample(range(120), rng.randrange(5))))
        for n in range(60)
    ]
    sliding_windows = [
        (300 - 7 * n % 31, " ".join(chain_words[8 * n : 8 * n + 100]))
        for n in range(31)
    ]
    with_footer = [
        (400 + n, f"{generate_text(n, n % 9)} {generate_text('footer', 30)}")
        for n in range(30)
    ]
    at_threshold = [
        (500, " ".join(boundary_words)),
        (501, " ".join(boundary_words[:12])),
        (502, " ".join(boundary_words[3:])),
    ]
    short_docs = [
        (600, "Ab cd"),
        (601, "aB\tCD\n"),
        (602, "ab cd ef"),
        (603, "Éa"),
        (604, "éa"),
    ]
    edge_case_ids = [
        (-5, article),
        (None, article),
        (None, "alone"),
        (7, "twice"),
        (7, "twice"),
        (7, "no"),
    ]
    long_docs = [
        (700, long_text),
        (701, replace_words(long_text, [9, 20_000])),
        (702, "so " * 5000),
        (703, "so " * 6),
    ]
    # Variants of a base text that match each other, connect only through the base, or do not match.
    variants = [(850, generate_text(("base", 3), 20))] + [
        (
            800 + 10 * suffix_len + n,
            f"{generate_text(('base', suffix_len), 20)} {generate_text((suffix_len, n), suffix_len)}",
        )
        for suffix_len in (1, 3, 4)
        for n in (0, 0, 1, 2)
    ]
    cases = (
        near_duplicates,
        sliding_windows,
        with_footer,
        at_threshold,
        short_docs,
        edge_case_ids,
        long_docs,
        variants,
    )
    return [row for case_rows in cases for row in case_rows] + BLANK_DOCS


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(tile_rows=4),
        SimilarityConfig(0.5, shingle_words=2, tile_entries=600),
    ],
    ids=["default", "tiny tiles", "loose"],
)
def test_clusters_and_link_counts_match_brute_force(spark, many_partitions, similarity):
    rows = make_edge_case_rows()
    clusters_df = cluster_by_jaccard(documents(spark, rows), similarity)
    expected = brute_force_similar_pairs(
        rows, Fraction(*similarity.ratio), similarity.shingle_words
    )
    assert (
        collect_row_counts(
            clusters_df, "doc_id", "n_shingles", "component_id", "n_links"
        )
        == expected
    )


def test_keeps_one_row_per_cluster(spark):
    article = generate_text("article", 200)
    expected_rows = [
        (1, article),
        (4, "twice"),
        (5, "alone"),
        (None, "no id"),
        *BLANK_DOCS,
    ]
    duplicate_rows = [
        (2, article),
        (3, replace_words(article, [50])),
        (4, "twice"),
        (None, "no id"),
        (None, article),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, expected_rows + duplicate_rows)
    )
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        expected_rows
    )
    samples.assert_other_columns_untouched(deduplicated_df)


def test_sample_corpus_matches_sql(spark, small_dir):
    actual = queries.near_duplicate_groups(spark, small_dir).toArrow()
    assert_same_rows(actual, run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, small_dir))


@pytest.mark.parametrize("universe", [40, 3000, 200_000])
def test_counts_overlaps_for_dense_and_sparse_tiles(universe):
    rng = random.Random(universe)
    left, right = (
        [{0, *rng.sample(range(universe), rng.randrange(40))} for _ in range(n_rows)]
        for n_rows in (150, 110)
    )
    actual = count_overlaps(*[pa.array(map(list, side)) for side in (left, right)])
    assert np.array_equal(actual, [[len(a & b) for b in right] for a in left])


def test_long_shuffled_path_forms_one_component(spark):
    path = random.Random(1).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(501, 500)]
    with ScratchSpace() as scratch:
        components_df = connected_components(
            create_local_dataframe(spark, edges, "node long, parent long"), scratch
        )
        assert dict(components_df.collect()) == dict.fromkeys(range(1, 300), 0) | {
            501: 500
        }
