"""Generate candidate pairs (routes) from each text segment to earlier segments it may overlap.

A window is a fixed number of consecutive words, and a segment is a bounded run of windows. Routing
has no false negatives: if a window also occurs in a document with a smaller id, its segment is
routed to one such occurrence. The candidate set stays small because each window needs at most one
route, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskglass.llm.documents import DOC_KEY_COLUMNS, select_texts
from riskglass.llm.hashing import (
    distinct,
    to_hash_list_array,
    hash_words,
    sliding_reduce,
    iter_text_chunks,
    hash_windows,
)
from riskglass.llm.scratch import ScratchSpace
from riskglass.operators.joins import broadcast_if_small

SEGMENT_KEY_COLUMNS = ["doc_id", "digest"]
SOURCE_KEY_COLUMNS = ["source_id", "source_digest"]


def route_segments(
    docs: DataFrame, window_words: int, segment_windows: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return candidate segments with their ``start`` and ``words``, and segment-to-source routes."""
    segmenter = _Segmenter(window_words, segment_windows)
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    with ScratchSpace() as local_scratch:
        candidates = local_scratch.keep(
            _find_candidate_sources(
                local_scratch.keep(segmenter.sketches(texts)), local_scratch
            )
        )
        direct_routes = candidates.select(*SEGMENT_KEY_COLUMNS, F.inline("sources"))
        segments = scratch.keep(
            segmenter.segments(
                texts, _group_active_segments(candidates, direct_routes, local_scratch)
            )
        )
        window_routes = _find_first_occurrences(
            segments, "windows", local_scratch
        ).filter("source_id < doc_id")
        return segments, scratch.keep(
            direct_routes.union(
                window_routes.select(*SEGMENT_KEY_COLUMNS, *SOURCE_KEY_COLUMNS)
            ).distinct()
        )


@dataclass(frozen=True)
class _Segmenter:
    """Splits texts into segments so that every window is fully contained in exactly one.

    A window's anchor is its minimizer: the smallest hash among its half-length n-grams. Identical
    windows share an anchor and adjacent windows usually do, so a segment has few distinct anchors.
    """

    width: int
    stride: int

    def sketches(self, texts: DataFrame) -> DataFrame:
        """Compute the ``digest`` and distinct ``anchors`` of every segment."""

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                if chunk_segments := list(self._cut(chunk)):
                    row_indices, _, digests, words = zip(*chunk_segments)
                    anchors = to_hash_list_array(
                        [
                            distinct(self._anchors(segment_words))
                            for segment_words in words
                        ]
                    )
                    columns = [
                        chunk["doc_id"].take(list(row_indices)),
                        pa.array(digests),
                        anchors,
                    ]
                    yield pa.record_batch(columns, [*SEGMENT_KEY_COLUMNS, "anchors"])

        return texts.mapInArrow(
            compute_sketches, "doc_id bigint, digest bigint, anchors array<bigint>"
        )

    def segments(self, texts: DataFrame, active_segments: DataFrame) -> DataFrame:
        """Extract active segments' ``words`` and the hashed ``windows`` with high-frequency anchors."""

        def extract_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                frequent_anchors = [
                    dict(entries) for entries in chunk["wanted"].to_pylist()
                ]
                chunk_segments = [
                    (
                        row,
                        start,
                        digest,
                        words,
                        self._windows_at(words, frequent_anchors[row][digest]),
                    )
                    for row, start, digest, words in self._cut(chunk)
                    if digest in frequent_anchors[row]
                ]
                if chunk_segments:
                    row_indices, starts, digests, words, windows = zip(*chunk_segments)
                    yield (
                        chunk.select(list(DOC_KEY_COLUMNS))
                        .take(list(row_indices))
                        .append_column("start", pa.array(starts))
                        .append_column("digest", pa.array(digests))
                        .append_column("words", to_hash_list_array(words))
                        .append_column("windows", to_hash_list_array(windows))
                    )

        return texts.join(broadcast_if_small(active_segments), "doc_id").mapInArrow(
            extract_segments,
            "doc_id bigint, text_hash bigint, start bigint, digest bigint,"
            " words array<bigint>, windows array<bigint>",
        )

    def _cut(self, chunk: pa.RecordBatch) -> Iterator[tuple[int, int, int, np.ndarray]]:
        for row, words in enumerate(hash_words(chunk["text"])):
            for start in range(0, len(words) - self.width + 1, self.stride):
                segment_words = words[start : start + self.stride + self.width - 1]
                yield row, start, xxhash.xxh3_64_intdigest(
                    segment_words
                ) - 2**63, segment_words

    def _anchors(self, words: np.ndarray) -> np.ndarray:
        ngram_size = (self.width + 1) // 2
        return sliding_reduce(
            hash_windows(words, ngram_size), self.width - ngram_size + 1, np.minimum
        )

    def _windows_at(self, words: np.ndarray, anchors: list[int]) -> np.ndarray:
        if not anchors:
            return words[:0]
        mask = np.isin(self._anchors(words).view(np.int64), anchors)
        return distinct(hash_windows(words, self.width)[mask])


def _find_first_occurrences(
    segments: DataFrame, hash_column: str, scratch: ScratchSpace
) -> DataFrame:
    """Join each segment ``hash`` that appears in multiple documents to its first occurrence."""
    occurrences = segments.select(
        *SEGMENT_KEY_COLUMNS, F.explode(hash_column).alias("hash")
    )
    first_occurrences = occurrences.groupBy("hash").agg(
        F.min("doc_id").alias("source_id"),
        F.min_by("digest", "doc_id").alias("source_digest"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("holders"),
    )
    return occurrences.join(
        scratch.keep(first_occurrences.filter("source_id < last_id").drop("last_id")),
        "hash",
    )


def _find_candidate_sources(sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return candidate ``sources`` and high-frequency (``crowded``) anchors per matching segment.

    An exact duplicate is routed to its original. If exactly two segments share an anchor, the later
    is routed to the earlier. With more than two, the first may lack a window that later ones share,
    so those segments are routed by window hash instead.
    """
    content_keys = ["digest", "check"]
    checksummed_df = sketches.withColumn("check", F.xxhash64("anchors"))
    originals = scratch.keep(
        checksummed_df.groupBy(*content_keys).agg(
            F.min("doc_id").alias("doc_id"),
            F.max("doc_id").alias("last_id"),
            F.first("anchors").alias("anchors"),
        )
    )
    duplicate_sources = originals.filter("doc_id < last_id").selectExpr(
        *content_keys, "doc_id AS source_id", "digest AS source_digest"
    )
    has_earlier_source = F.col("source_id") < F.col("doc_id")
    source = F.struct(*SOURCE_KEY_COLUMNS)
    duplicates = (
        checksummed_df.join(duplicate_sources, content_keys)
        .filter(has_earlier_source)
        .select(*SEGMENT_KEY_COLUMNS, source.alias("source"))
    )
    anchor_matches = _find_first_occurrences(originals, "anchors", scratch).select(
        *SEGMENT_KEY_COLUMNS,
        F.when(has_earlier_source & (F.col("holders") == 2), source).alias("source"),
        F.when(F.col("holders") > 2, F.col("hash")).alias("anchor"),
    )
    return (
        anchor_matches.unionByName(duplicates, allowMissingColumns=True)
        .groupBy(*SEGMENT_KEY_COLUMNS)
        .agg(
            F.collect_set("source").alias("sources"),
            F.collect_set("anchor").alias("crowded"),
        )
    )


def _group_active_segments(
    candidates: DataFrame, routes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Build a per-document map from each active segment's digest to its high-frequency anchors."""
    sources = routes.select(*SOURCE_KEY_COLUMNS).distinct().toDF(*SEGMENT_KEY_COLUMNS)
    entry = F.struct("digest", F.coalesce("crowded", F.array()))
    return scratch.keep(
        candidates.join(sources, SEGMENT_KEY_COLUMNS, "full")
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("wanted"))
    )
