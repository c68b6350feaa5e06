"""Detect benchmark contamination in documents with spaced seeds, using only SQL expressions.

A seed is the hash of the tokens selected by a fixed mask. Tokens in the mask's gaps are ignored,
so a copy with a few substituted words still shares seeds with the original. Each matching seed
aligns a document with a benchmark item, and the alignment is then verified token by token.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskglass.llm.documents import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    compute_once,
    let,
    extract_matches,
    pack_rows,
    select_texts,
    unpack_rows,
)
from riskglass.llm.scratch import ScratchSpace, materialise

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Maximum number of 64-bit cells in the Bloom filter of benchmark seeds.
BLOOM_FILTER_CELLS = 2**21
BLOOM_BITS_PER_SEED = 3


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Match settings: an overlap is ``window`` tokens with at most ``substitutions`` mismatches.

    The masks must be lossless: for any mismatch positions, some mask placement avoids them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "11111101", "11001001111")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"these masks miss overlaps that differ at positions {mismatches}"
                )

    @property
    def shortest_item(self) -> int:
        return min(map(len, self.masks))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated``, ``n_overlaps`` and ``longest_overlap`` based on ``find_overlaps``.

    All rows are preserved. Rows without an overlap get false for the flag and 0 for both metrics.
    """
    overlap_stats = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.count("*").alias("n"), F.expr("max(end - start) AS longest"))
    )
    return unpack_rows(
        join_on_doc_key(pack_rows(docs), materialise(overlap_stats).rows),
        contaminated=F.col("n").isNotNull(),
        n_overlaps=F.zeroifnull("n"),
        longest_overlap=F.zeroifnull("longest"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows of ``docs`` matched by ``find_overlaps``, leaving the rest unchanged."""
    contaminated_keys = find_overlaps(docs, benchmark, seeds).select(*DOC_KEY_COLUMNS)
    return unpack_rows(join_on_doc_key(pack_rows(docs), contaminated_keys, "left_anti"))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per matching alignment of a document and an item (``item_id``, ``text``).

    Tokens are lowercased runs of letters and digits. [``start``, ``end``) is the zero-based token
    range covering the document's first through last matching window. It aligns with the benchmark
    item at token ``item_start`` and contains ``n_substituted`` mismatches.

    Items shorter than a window must match exactly and in full. Items shorter than every mask are
    skipped, since they could match by chance. Null and empty texts never match, long texts are not
    truncated, null ids are preserved, and duplicate rows in either input count once. Other columns
    are ignored. The result is empty if either input is empty.
    """
    with ScratchSpace() as scratch:
        items = scratch.keep(
            benchmark.select("item_id", _tokenize().alias("tokens"))
            .distinct()
            .withColumn("item", F.monotonically_increasing_id())
        )
        benchmark_seeds = scratch.keep(
            _generate_seeds(items, seeds, "item").withColumnRenamed("at", "item_at")
        )
        doc_seeds = _generate_seeds(
            select_texts(docs).withColumn("tokens", _tokenize()),
            seeds,
            *DOC_KEY_COLUMNS,
        )
        # low and high are item token offsets that bound every window containing a seed match.
        low = F.greatest(F.min("item_at") - seeds.window, -F.col("shift"), F.lit(0))
        alignments = scratch.keep(
            _apply_bloom_filter(doc_seeds, benchmark_seeds)
            .join(benchmark_seeds, "seed")
            .withColumn("shift", F.col("at") - F.col("item_at"))
            .groupBy(*DOC_KEY_COLUMNS, "item", "shift")
            .agg(low.alias("low"), (F.max("item_at") + seeds.window).alias("high"))
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(
                F.collect_list(F.struct("item", "shift", "low", "high")).alias(
                    "alignments"
                )
            )
        )
        return materialise(
            _verify_alignments(
                join_on_doc_key(select_texts(docs), alignments, "inner"), items, seeds
            )
        ).rows


def _tokenize() -> Column:
    return extract_matches(F.lower("text"), TOKEN_PATTERN)


def _generate_seeds(df: DataFrame, seeds: SpacedSeeds, *key_columns: str) -> DataFrame:
    """Generate a ``seed`` for each mask and each position ``at`` where it fits in ``tokens``."""
    hashes, position = F.col("hashes"), F.col("at")
    seed_exprs = [
        F.when(
            position + len(mask) <= F.size(hashes),
            F.xxhash64(
                F.lit(mask_index),
                *[hashes[position + offset] for offset in _mask_offsets(mask)],
            ),
        )
        for mask_index, mask in enumerate(seeds.masks)
    ]
    last_position = F.greatest(F.size(hashes) - seeds.shortest_item, F.lit(0))
    return (
        df.select(
            *key_columns,
            F.transform("tokens", lambda token: F.xxhash64(token)).alias("hashes"),
        )
        .withColumn("at", F.explode(F.sequence(F.lit(0), last_position)))
        .select(*key_columns, position, F.explode(F.array(*seed_exprs)).alias("seed"))
        .filter("seed IS NOT NULL")
    )


def _apply_bloom_filter(doc_seeds: DataFrame, benchmark_seeds: DataFrame) -> DataFrame:
    """Filter out most non-matching seeds before any shuffle, regardless of benchmark size."""
    cell_index = F.col("seed").bitwiseAND(BLOOM_FILTER_CELLS - 1)
    bit_positions = [
        f"int(shiftright(seed, {58 - 6 * n}) & 63)" for n in range(BLOOM_BITS_PER_SEED)
    ]
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = benchmark_seeds.groupBy(cell_index.alias("cell")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    might_contain = (cell_index == F.col("cell")) & (
        F.col("bits").bitwiseAND(bitmask) == bitmask
    )
    return doc_seeds.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _verify_alignments(
    candidates: DataFrame, items: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    low, shift = F.col("low"), F.col("shift")
    doc_tokens = F.slice("all_tokens", low + shift + 1, F.col("high") - low)
    excerpts = (
        candidates.select(
            *DOC_KEY_COLUMNS, "alignments", _tokenize().alias("all_tokens")
        )
        .select(*DOC_KEY_COLUMNS, "all_tokens", F.inline("alignments"))
        .select(*DOC_KEY_COLUMNS, "item", low, shift, doc_tokens.alias("ours"))
        .join(items, "item")
    )
    length = F.least(F.size("ours"), F.size("tokens") - low)
    item_tokens = F.slice("tokens", low + 1, length)
    mismatch_flags = F.zip_with(
        F.slice("ours", 1, length), item_tokens, lambda a, b: a != b
    )
    width = F.least(F.size("tokens"), F.lit(seeds.window))
    max_mismatches = F.when(width == seeds.window, seeds.substitutions).otherwise(0)

    def find_extent(flags: Column) -> Column:
        def count_mismatches(start: Column, n_tokens: Column) -> Column:
            return F.size(F.array_remove(F.slice(flags, start + 1, n_tokens), False))

        def merge_windows(starts: Column) -> Column:
            start = F.array_min(starts)
            n_tokens = F.array_max(starts) - F.array_min(starts) + width
            return F.array(start, n_tokens, count_mismatches(start, n_tokens))

        starts = F.when(length >= width, F.sequence(F.lit(0), length - width))
        return let(
            F.filter(
                starts,
                lambda position: count_mismatches(position, width) <= max_mismatches,
            ),
            merge_windows,
        )

    start, n_tokens, n_substituted = (F.col("extent")[i] for i in range(3))
    return (
        compute_once(excerpts, extent=let(mismatch_flags, find_extent))
        .filter(start.isNotNull())
        .select(
            *DOC_KEY_COLUMNS,
            "item_id",
            (low + shift + start).alias("start"),
            (low + shift + start + n_tokens).alias("end"),
            (low + start).alias("item_start"),
            n_substituted.alias("n_substituted"),
        )
        .distinct()
    )
