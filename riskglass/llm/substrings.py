"""Exact substring deduplication: remove long passages that occur in an earlier document.

Documents are split into overlapping segments. Source segments, which later segments may duplicate,
are grouped into reference shards, and a suffix automaton is built for each shard. Query segments
are streamed through it to compute matching statistics. Maximal matches that meet the length
threshold are removed.

Matching every segment against every shard would take quadratic time, so hashes route each segment
to the few relevant shards. These hashes are only used for routing; the automata find the spans.
The most queried shards are broadcast so that hot passages do not skew a single task. Total shard
size grows with the corpus, so the rest are built in the tasks their queries are shuffled to.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskglass.llm.automaton import Automaton, build_automaton, find_maximal_matches
from riskglass.llm.documents import (
    DOC_KEY_COLUMNS,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    join_on_doc_key,
    let,
    extract_matches,
    pack_rows,
    total,
    unpack_rows,
)
from riskglass.llm.routing import (
    SEGMENT_KEY_COLUMNS,
    SOURCE_KEY_COLUMNS,
    route_segments,
)
from riskglass.llm.scratch import ScratchSpace, materialise

MATCH_COLUMNS = [*SEGMENT_KEY_COLUMNS, "first", "stop"]
MATCH_SCHEMA = ", ".join(f"{name} bigint" for name in MATCH_COLUMNS)


@dataclass(frozen=True)
class ShardingConfig:
    """Size limits for a single task or broadcast. These settings do not affect the results.

    Each segment has ``segment_windows`` windows. Each shard holds about ``shard_segments`` source
    segments and serves about ``shard_readers`` query segments. ``broadcast_shards`` is the number
    of shards to broadcast.
    """

    segment_windows: int = 512
    shard_segments: int = 64
    shard_readers: int = 2048
    broadcast_shards: int = 4


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each document's ``text``.

    Adds ``removed_spans`` and ``n_removed``, the number of words removed. Each word is removed with
    its leading whitespace, and all other whitespace is preserved. No rows are dropped: a full
    duplicate becomes blank, and a text without spans (including null) is unchanged.
    """
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    spans_by_doc = materialise(
        find_repeated_spans(docs, min_words, sharding)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sorted_spans)
    ).rows
    text = F.col("row.text")
    spans = F.coalesce("spans", F.array())
    return unpack_rows(
        join_on_doc_key(pack_rows(docs), spans_by_doc),
        text=F.when(F.col("spans").isNull(), text).otherwise(
            _cut(text, F.col("spans"))
        ),
        removed_spans=spans,
        n_removed=total(F.transform(spans, lambda span: span["end"] - span["start"])),
    )


def find_repeated_spans(
    docs: DataFrame, min_words: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Find the maximal zero-based word spans [``start``, ``end``) that duplicate earlier text.

    A word is in a span if it is part of ``min_words`` consecutive words that also occur in a
    document with a smaller id. Words are compared exactly, using 64-bit hashes. Repeats within one
    text or between rows with the same id are ignored, and duplicate rows share their spans. A row
    with a null id is neither earlier nor later than any other. Null and short texts have no spans,
    long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("a passage must have a word")
    with ScratchSpace() as scratch:
        segments, routes = route_segments(
            docs, min_words, sharding.segment_windows, scratch
        )
        query_counts = scratch.keep(
            routes.groupBy(*SOURCE_KEY_COLUMNS).agg(F.count("*").alias("readers"))
        )
        broadcast_limit = sharding.broadcast_shards * sharding.shard_segments
        hot_sources = scratch.keep(
            query_counts.orderBy(F.desc("readers"), *SOURCE_KEY_COLUMNS).limit(
                broadcast_limit
            )
        )
        cold_sources = query_counts.join(
            F.broadcast(hot_sources), SOURCE_KEY_COLUMNS, "left_anti"
        )
        matcher = _SegmentMatcher(segments, routes, min_words, sharding)
        matches = matcher.by_broadcast(hot_sources, scratch).union(
            matcher.by_shuffle(cold_sources)
        )
        spans = segments.join(matches, SEGMENT_KEY_COLUMNS).selectExpr(
            *DOC_KEY_COLUMNS, "start + first AS start", "start + stop AS end"
        )
        return materialise(_merge_spans(spans)).rows


@dataclass(frozen=True)
class _SegmentMatcher:
    """Matches query segments against the automata of the shards that hold their sources."""

    segments: DataFrame
    routes: DataFrame
    min_words: int
    sharding: ShardingConfig

    def by_broadcast(self, sources: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Match by broadcasting the automata. ``sources`` is collected, so its size must be bounded."""
        shard = F.pmod(
            F.xxhash64("source_id"), F.lit(max(1, self.sharding.broadcast_shards))
        )
        sharded_sources = F.broadcast(sources.withColumn("shard", shard))
        passages_by_shard = defaultdict(list)
        for row in self._passages(sharded_sources, SOURCE_KEY_COLUMNS).collect():
            passages_by_shard[row.shard].append((row.doc_id, row.words))
        automata = sources.sparkSession.sparkContext.broadcast(
            {
                shard_id: build_automaton(passages)
                for shard_id, passages in passages_by_shard.items()
            }
        )
        scratch.callback(automata.destroy)
        min_words = self.min_words

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_matches(automata.value, batch, min_words).to_batches()

        queries = self._passages(
            self.routes.join(sharded_sources, SOURCE_KEY_COLUMNS), SEGMENT_KEY_COLUMNS
        )
        return queries.mapInArrow(match_partition, MATCH_SCHEMA)

    def by_shuffle(self, sources: DataFrame) -> DataFrame:
        """Match by shuffling segments to their shards. Heavily queried sources are salted across shards."""
        min_words = self.min_words
        sharding = self.sharding
        query_load = F.col("readers") / sharding.shard_readers
        sources = sources.withColumn("lanes", F.ceil(query_load))
        estimated_shards = sources.select(
            F.sum(query_load + F.col("lanes") / sharding.shard_segments)
        ).first()[0]
        shard = F.pmod(
            F.xxhash64(*SOURCE_KEY_COLUMNS, "lane"),
            F.lit(math.ceil(estimated_shards or 1)),
        )
        salted_sources = sources.withColumn(
            "lane", F.expr("explode(sequence(0L, lanes - 1))")
        )
        salt = F.pmod(F.xxhash64(*SEGMENT_KEY_COLUMNS), "lanes")
        salted_routes = self.routes.join(sources, SOURCE_KEY_COLUMNS).withColumn(
            "lane", salt
        )

        def match_shard(
            key: tuple[pa.Scalar, ...], shard_sources: pa.Table, queries: pa.Table
        ) -> pa.Table:
            automaton = build_automaton(
                zip(
                    shard_sources["doc_id"].to_pylist(), _iter_word_lists(shard_sources)
                )
            )
            return _find_matches({key[0].as_py(): automaton}, queries, min_words)

        return (
            self._passages(
                salted_sources.withColumn("shard", shard), SOURCE_KEY_COLUMNS
            )
            .groupBy("shard")
            .cogroup(
                self._passages(
                    salted_routes.withColumn("shard", shard), SEGMENT_KEY_COLUMNS
                ).groupBy("shard")
            )
            .applyInArrow(match_shard, MATCH_SCHEMA)
        )

    def _passages(self, assignments: DataFrame, key_columns: list[str]) -> DataFrame:
        """Look up segment words by ``key_columns``, returning one row per ``shard`` and segment."""
        segment_shards = assignments.select("shard", *key_columns).toDF(
            "shard", *SEGMENT_KEY_COLUMNS
        )
        return (
            self.segments.join(segment_shards, SEGMENT_KEY_COLUMNS)
            .groupBy("shard", *SEGMENT_KEY_COLUMNS)
            .agg(F.first("words"))
            .toDF("shard", *SEGMENT_KEY_COLUMNS, "words")
        )


def _find_matches(
    automata: Mapping[int, Automaton],
    queries: pa.Table | pa.RecordBatch,
    min_words: int,
) -> pa.Table:
    query_keys = zip(
        *[queries[name].to_pylist() for name in ("shard", *SEGMENT_KEY_COLUMNS)]
    )
    matches = [
        dict(zip(MATCH_COLUMNS, (doc_id, digest, *span)))
        for (shard, doc_id, digest), words in zip(query_keys, _iter_word_lists(queries))
        for span in find_maximal_matches(automata[shard], words, doc_id, min_words)
    ]
    return pa.Table.from_pylist(
        matches, pa.schema(dict.fromkeys(MATCH_COLUMNS, pa.int64()))
    )


def _iter_word_lists(passages: pa.Table | pa.RecordBatch) -> Iterator[list[int]]:
    return (words.values.to_numpy().tolist() for words in passages["words"])


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy(*DOC_KEY_COLUMNS, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _cut(text: Column, spans: Column) -> Column:
    def remove_spans(tokens: Column) -> Column:
        starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
        ends = F.array_append(spans["start"].cast("array<int>"), F.size(tokens))
        retained_slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return F.array_join(F.flatten(retained_slices), "")

    return let(
        extract_matches(
            text, rf"{WHITESPACE_PATTERN}*+{WORD_PATTERN}|{WHITESPACE_PATTERN}+"
        ),
        remove_spans,
    )
