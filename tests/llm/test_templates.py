"""Tests for detecting and removing recurring line templates, using synthetic lines."""

from collections import Counter

import pytest

from riskglass.llm import queries
from riskglass.llm.templates import drop_template_lines, find_template_lines
from riskglass.operators import joins
from tests.comparison import run_sql
from tests.llm import samples
from tests.llm.samples import BLANK_DOCS, collect_row_counts, documents, generate_text


def make_post(n: int) -> tuple[str, str]:
    """Return a forum post and its expected text after template removal."""
    lines = [
        (f"Posted by {generate_text(n, 1)} in the garden forum on 2024-01-{n}", False),
        (f"It was {generate_text(('body', n), 8)}", True),
        ("", True),
        (f"{n} comments,  write to {generate_text(n, 1)}@example.org", False),
        (f"| {n} | {n + 1} |", True),
        ("* * *", False),
        (
            "Only four texts have this line" if n < 4 else generate_text(("end", n), 6),
            True,
        ),
    ]
    return "\n".join(line for line, _ in lines), "\n".join(
        line for line, keep in lines if keep
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_removes_only_recurring_template_lines(
    spark, many_partitions, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    long_text = "\n".join(generate_text(n, 9) for n in range(100, 3000))
    changed = [(n, *make_post(n)) for n in [*range(12), 3]] + [
        (None, *make_post(12)),
        (20, "* * *", ""),
    ]
    changed.append((21, f"* * *\n{long_text}\n* * *", long_text))
    duplicates = [(100 + n, "Copies of a text\ncount once") for n in range(9)]
    unchanged = [
        *duplicates,
        (3, "same id"),
        (30, "echo\n" * 50),
        (31, generate_text(1, 40_000)),
        *BLANK_DOCS,
    ]
    rows = changed + [(doc_id, text, text) for doc_id, text in unchanged]
    cleaned_df = drop_template_lines(documents(spark, [row[:2] for row in rows]))
    assert collect_row_counts(cleaned_df, "doc_id", "text") == Counter(
        row[::2] for row in rows
    )
    assert collect_row_counts(
        cleaned_df.filter("doc_id IN (0, 901)"), "n_lines", "n_dropped_lines"
    ) == Counter([(7, 3), (0, 0)])
    samples.assert_other_columns_untouched(cleaned_df)


def test_variable_fields_become_wildcards(spark):
    frequent_names = [
        (50 + n, f"Photo taken by {generate_text(n % 3, 1)} last week\n{n}")
        for n in range(18)
    ]
    templates_df = find_template_lines(
        documents(spark, [(n, make_post(n)[0]) for n in range(8)] + frequent_names)
    )
    assert set(
        collect_row_counts(
            templates_df, "template", "line_no", "n_documents", "first_id"
        )
    ) == {
        ("Posted by <*> in the garden forum on <*>", 0, 8, 0),
        ("<*> comments, write to <*>", 3, 8, 0),
        ("* * *", 5, 8, 0),
        ("Photo taken by <*> last week", 0, 18, 50),
    }


def test_keep_first_preserves_template_in_first_document(spark):
    docs_df = documents(
        spark, [(n, f"A shared line\n{generate_text(n, 5)}") for n in range(3, 9)]
    )
    cleaned_df = drop_template_lines(docs_df, keep_first=True)
    assert [row.doc_id for row in cleaned_df.collect() if "shared" in row.text] == [3]


def test_empty_input_returns_empty_output(spark):
    assert drop_template_lines(documents(spark, [])).isEmpty()


def test_removes_frequent_sample_corpus_lines_and_few_others(spark, medium_dir):
    query = """SELECT line, count(*) AS n
        FROM (SELECT text, unnest(string_split(text, chr(10))) AS line FROM documents)
        WHERE trim(line) != '' GROUP BY line HAVING count(DISTINCT text) >= 5"""
    frequent_lines = dict(zip(*run_sql(query, medium_dir).to_pydict().values()))
    cleaned_rows = queries.texts_without_templates(spark, medium_dir).collect()
    assert not any(
        line in frequent_lines for row in cleaned_rows for line in row.text.split("\n")
    )
    assert (
        1
        <= sum(row.n_dropped_lines for row in cleaned_rows)
        / sum(frequent_lines.values())
        < 1.05
    )
