"""Small document DataFrames for tests. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from riskglass.sources.small import create_local_dataframe
from tests.comparison import get_query_plan

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "text_hash",
    "found_doc_id",
    "node",
    "tokens",
    "line",
    "spans",
    "leaf",
    "a.b c",
)
BLANK_DOCS = [(901, None), (902, ""), (903, " \t\r\n\x0b\x0c")]


def generate_text(seed: object, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def replace_words(text: str, positions: Iterable[int], suffix: str = "x") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] += suffix
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to catch name collisions."""
    df = create_local_dataframe(spark, rows, "doc_id bigint, text string")
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS]
    ).repartition(3)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_other_columns_untouched(df: DataFrame) -> None:
    assert df.columns[: 2 + len(CONFLICTING_COLUMNS)] == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    assert {row[name] for row in df.collect() for name in CONFLICTING_COLUMNS} == {
        "mine"
    }


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in get_query_plan(df) for keyword in ("Python", "InArrow", "InPandas")
    )
