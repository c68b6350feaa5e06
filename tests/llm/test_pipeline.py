"""End-to-end pipeline tests on a corpus with known bad records. The texts and insult are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from riskglass.llm.corpus import read_table
from riskglass.llm.scratch import materialise
from riskglass.sources.small import create_local_dataframe
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    BLANK_DOCS,
    documents,
    generate_text,
    replace_words,
)

ITEM = generate_text("item", 25)
FOOTER = "Sent from my toaster"
ARTICLE = generate_text("article", 200)
CLEAN_DOCS = [(n, generate_text(n, 60)) for n in range(40)] + [
    (None, generate_text("no id", 30)),
    (40, generate_text("long", 9000)),
]
TOXIC_DOCS = [(100 + n, f"{generate_text(-n, 40)} you blorgwit") for n in range(1, 16)]
DOCS_WITH_FOOTER = [
    (200 + n, f"{generate_text(('footed', n), 30)}\n{FOOTER}") for n in range(6)
]
FOOTER_ONLY_DOCS = [(210, FOOTER)]
ORIGINAL_DOCS = [(300, ARTICLE)]
DUPLICATE_DOCS = [(300, ARTICLE), (301, ARTICLE), (302, replace_words(ARTICLE, [70]))]
CONTAMINATED_DOCS = [(400, f"{generate_text('leaky', 50)} {replace_words(ITEM, [12])}")]


def write_corpus(spark, output_dir, rows) -> str:
    docs_df = documents(spark, rows).selectExpr(
        "*",
        "if(doc_id % 7 = 0, NULL, 'en') AS lang",
        "string(NULL) AS source",
        "bigint(length(text)) AS n_chars",
    )
    label_rows = [
        (doc_id, 1, int((doc_id, text) in TOXIC_DOCS)) for doc_id, text in rows
    ]
    tables = {
        "documents": docs_df,
        "labels": create_local_dataframe(
            spark, label_rows, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_local_dataframe(
            spark, [(0, ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def count_ids(rows) -> Counter:
    return Counter(row[0] for row in rows)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    drops_by_stage = [
        TOXIC_DOCS,
        FOOTER_ONLY_DOCS,
        DUPLICATE_DOCS,
        CONTAMINATED_DOCS,
        BLANK_DOCS,
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        sum(drops_by_stage, CLEAN_DOCS + DOCS_WITH_FOOTER + ORIGINAL_DOCS),
    )
    docs_df = read_table(spark, data_dir, "documents")
    input_dtypes = docs_df.dtypes
    for (name, stage), expected_drops in zip(
        corpus_pipeline.STAGES, drops_by_stage, strict=True
    ):
        assert docs_df.dtypes == input_dtypes
        counts_before = count_ids(docs_df.collect())
        docs_df = materialise(stage(spark, docs_df, data_dir)).rows
        assert count_ids(docs_df.collect()) == counts_before - count_ids(
            expected_drops
        ), name

    output_rows = docs_df.collect()
    assert [row.doc_id for row in output_rows if FOOTER in row.text] == [200]
    assert all(
        row.n_chars == len(row.text) and row.rate == pytest.approx(1)
        for row in output_rows
    )
    assert {row[name] for row in output_rows for name in CONFLICTING_COLUMNS} == {
        "mine"
    }


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    output_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert output_df.isEmpty() and output_df.columns[-3:] == [
        "domain",
        "rate",
        "copy_no",
    ]
