"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Given an incidence matrix A with one row per document and one column per shingle, A times its
transpose holds all pairwise intersection sizes. Nearly all pairs can be pruned by an overlap bound:
at threshold t, a row with n shingles must share at least t * n of them with any match.

1. Deduplicate identical rows, so exact duplicates add no further work.
2. Count shingle frequencies in one block of columns and prune rows with too many unshared shingles.
3. Drop unshared shingles from the remaining rows. Rows that become equivalent, such as pages that
   differ only in a timestamp, are merged into one representative.
4. Partition rows into bounded tiles, co-locating likely matches. Apply prefix and length filters:
   a row is compared with a tile only if it shares one of its rarest shingles with rows of
   comparable size in that tile. Both rows of any matching pair pass these filters.
5. Emit one row per document from each block product, never pairs, and merge connected components.

There are no false negatives. Near duplicates that each differ in different positions are spread
over as many tasks as needed, although counting their matches takes time proportional to the number
of matches. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskglass.llm.components import connected_components
from riskglass.llm.documents import (
    DOC_KEY_COLUMNS,
    ROW_COLUMN,
    join_on_doc_key,
    pack_rows,
    select_texts,
    unpack_rows,
)
from riskglass.llm.hashing import (
    distinct,
    to_hash_list_array,
    hash_words,
    iter_text_chunks,
    hash_windows,
)
from riskglass.llm.overlaps import label_components, count_overlaps
from riskglass.llm.scratch import ScratchSpace, materialise

# The first block samples this multiple of the unshared-shingle fraction a matching row may have.
FIRST_BLOCK_MARGIN = 1.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Document matching criteria and tile size limits. Tile sizes do not affect results."""

    threshold: float = 0.8
    shingle_words: int = 5
    tile_rows: int = 1024
    tile_entries: int = 2**19

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and a shingle must have a word"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, size: Column | str) -> Column:
        """Return the minimum overlap for a match, which is also the matching set's minimum size."""
        numerator, denominator = self.ratio
        return F.ceil(F.try_multiply(size, F.lit(numerator)) / denominator)


def cluster_by_jaccard(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the key, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Documents are compared as sets of ASCII-lowercased shingles. A text shorter than one shingle
    counts as a single shingle; null and blank texts have none and never match. The threshold is
    inclusive. ``component_id`` is the smallest id in the connected component, and ``n_links``
    counts the other rows a document matches, including identical texts and duplicate rows. Rows
    with a null id match normally but never supply the component id. Texts are not truncated, other
    columns are ignored, and empty input produces an empty result.
    """
    return _build_clusters(docs, config).drop("root")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_jaccard`` cluster, choosing the smallest id.

    Ties are broken by text hash. Documents without words are always kept.
    """
    matched = _build_clusters(docs, config).filter("n_links > 0")
    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("leads")
    flagged = join_on_doc_key(
        pack_rows(docs),
        materialise(
            matched.select(*DOC_KEY_COLUMNS, "root", has_min_id).distinct()
        ).rows,
    )
    representatives = (
        flagged.filter("leads")
        .groupBy("root")
        .agg(F.min_by(ROW_COLUMN, "text_hash").alias(ROW_COLUMN))
    )
    return unpack_rows(
        flagged.filter("root IS NULL")
        .select(ROW_COLUMN)
        .union(representatives.select(ROW_COLUMN))
    )


def _build_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    with ScratchSpace() as scratch:
        doc_signatures, shingle_sets, candidates = _find_candidate_sets(
            docs, config, scratch
        )
        candidate_docs = join_on_doc_key(
            select_texts(docs), candidates, "inner"
        ).dropDuplicates(["node"])
        full_sets = scratch.keep(
            _shingle_documents(candidate_docs.select("node", "copies", "text"), config)
        )
        representatives, equivalents = _merge_equivalent_rows(
            _prune_unshared_shingles(full_sets, config, scratch), config, scratch
        )
        blocks = _replicate_to_blocks(
            _assign_tiles(representatives, config, scratch), config, scratch
        )
        assignments = _assign_components(
            shingle_sets,
            equivalents,
            scratch.keep(_multiply_blocks(blocks, config)),
            scratch,
        )
        component_ids = scratch.keep(
            assignments.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        clustered_docs = doc_signatures.join(
            assignments.join(component_ids, "root"), "signature", "left"
        ).selectExpr(
            *DOC_KEY_COLUMNS,
            "size AS n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "zeroifnull(n_links) AS n_links",
            "root",
        )
        return materialise(clustered_docs).rows


def _shingle_documents(
    df: DataFrame, config: SimilarityConfig, sample_fraction: float = 1.0
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, ``signature`` and sampled ``shingles``."""
    width = config.shingle_words
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = [
                distinct(hash_windows(word_hashes, min(width, len(word_hashes))))
                for word_hashes in hash_words(pc.ascii_lower(chunk["text"]))
            ]
            yield (
                chunk.drop_columns("text")
                .append_column("size", pa.array(map(len, shingle_sets), pa.int64()))
                .append_column(
                    "signature",
                    pa.array(map(xxhash.xxh3_128_digest, shingle_sets), "binary"),
                )
                .append_column(
                    "shingles",
                    to_hash_list_array(
                        [hashes[hashes <= max_hash] for hashes in shingle_sets]
                    ),
                )
            )

    shingle_schema = StructType.fromDDL(
        "size bigint, signature binary, shingles array<bigint>"
    )
    return df.mapInArrow(
        shingle_batches, StructType([*df.drop("text").schema, *shingle_schema])
    )


def _find_candidate_sets(
    docs: DataFrame, config: SimilarityConfig, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document signatures, distinct shingle sets with node ids, and match candidates."""
    sample_fraction = FIRST_BLOCK_MARGIN * (1 - config.threshold)
    with materialise(
        _shingle_documents(select_texts(docs), config, sample_fraction)
    ) as first_block:
        doc_signatures = scratch.keep(first_block.rows.drop("shingles"))
        deduplicated = materialise(
            first_block.rows.filter("size > 0")
            .groupBy("signature", "size")
            .agg(
                F.min("doc_id").alias("first_id"),
                F.count("*").alias("copies"),
                F.min(F.struct(*DOC_KEY_COLUMNS)).alias("example"),
                F.first("shingles").alias("shingles"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
    with deduplicated:
        unshared_counts = (
            deduplicated.rows.select("node", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("node")
            .count()
        )
        shingle_sets = scratch.keep(
            deduplicated.rows.drop("shingles").join(unshared_counts, "node", "left")
        )
    is_candidate = F.col("size") - F.zeroifnull("count") >= config.least_overlap("size")
    return (
        doc_signatures,
        shingle_sets,
        shingle_sets.filter(is_candidate).select("example.*", "node", "copies"),
    )


def _prune_unshared_shingles(
    df: DataFrame, config: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Drop shingles that occur in only one row, then drop rows with too few left to match.

    Matching rows must share a shingle in the ``prefix`` of each row's rarest shingles, because the
    suffix alone is too small for a match. Rows whose prefixes overlap tend to share a ``cluster``.
    """
    entries = df.select(
        "node", "size", "copies", F.explode("shingles").alias("shingle")
    )
    shared_shingles = scratch.keep(
        entries.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min(F.xxhash64("node")).alias("leader"))
        .filter("holders > 1")
    )
    rarest_first = F.sort_array(
        F.collect_list(F.struct("holders", "shingle", "leader"))
    )
    overlap_slack = F.size("shared") - config.least_overlap("size")
    prefix = F.slice("shared", 1, (overlap_slack + 1).cast("int"))
    return scratch.keep(
        entries.join(shared_shingles, "shingle")
        .groupBy("node", "size", "copies")
        .agg(rarest_first.alias("shared"))
        .filter(overlap_slack >= 0)
        .select(
            "node",
            "size",
            "copies",
            F.col("shared.shingle").alias("shingles"),
            prefix["shingle"].alias("prefix"),
            F.array_min(prefix["leader"]).alias("cluster"),
        )
        .withColumn(
            "likeness", F.struct(F.xxhash64("shingles"), F.xxhash64("size", "shingles"))
        )
    )


def _merge_equivalent_rows(
    df: DataFrame, config: SimilarityConfig, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Merge rows that have the same size and shared shingles.

    Return one representative per group, plus a mapping from each merged row to its representative
    (``stand_in``) and within-group match count (``twin_links``). Equivalent rows have identical
    matches outside their group; within it, either every pair matches or none does.
    """
    numerator, denominator = config.ratio
    n_shared = F.size("shingles").cast("long")
    representatives = scratch.keep(
        df.groupBy("likeness", "size")
        .agg(
            F.min("node").alias("node"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("twins"),
            *[F.first(name).alias(name) for name in ("shingles", "prefix", "cluster")],
        )
        .withColumn(
            "mutual",
            denominator * n_shared >= numerator * (2 * F.col("size") - n_shared),
        )
    )
    multi_row_groups = representatives.filter("twins > 1").selectExpr(
        "likeness", "node AS stand_in", "copies AS together", "mutual"
    )
    equivalents = df.join(multi_row_groups, "likeness").selectExpr(
        "node", "stand_in", "if(mutual, together - copies, 0) AS twin_links"
    )
    return representatives, equivalents


def _assign_tiles(
    df: DataFrame, config: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Hash-partition each cluster into tiles, based on its row and shingle counts."""
    tile_fraction = F.greatest(
        F.size("shingles") / config.tile_entries, F.lit(1 / config.tile_rows)
    )
    tile_counts = scratch.keep(
        df.groupBy("cluster").agg(F.ceil(F.sum(tile_fraction)).alias("parts"))
    )
    tile_id = F.xxhash64("cluster", F.pmod(F.xxhash64("node"), "parts"))
    return scratch.keep(
        df.join(tile_counts, "cluster").withColumn("tile", tile_id).drop("parts")
    )


def _replicate_to_blocks(
    tiles: DataFrame, config: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Replicate each row to every block (``left``, ``right`` tile pair) where it could match."""
    prefix_entries = tiles.select(
        "node", "tile", "size", F.explode("prefix").alias("shingle")
    )
    prefix_index = scratch.keep(
        prefix_entries.groupBy("shingle", F.col("tile").alias("other")).agg(
            F.count("*").alias("holders"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
    )
    block_assignments = (
        prefix_entries.join(prefix_index, "shingle")
        .filter("tile != other OR holders > 1")
        .filter(F.col("largest") >= config.least_overlap("size"))
        .filter(F.col("size") >= config.least_overlap("smallest"))
        .selectExpr(
            "node", "least(tile, other) AS left", "greatest(tile, other) AS right"
        )
        .distinct()
    )
    return tiles.select("node", "tile", "size", "copies", "shingles").join(
        block_assignments, "node"
    )


def _multiply_blocks(blocks: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each matched row's match count (``links``) and smallest reachable node, per block."""
    numerator, denominator = config.ratio

    def multiply_block(block_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        node, size, copies, tile = (
            table[c].to_numpy() for c in ("node", "size", "copies", "tile")
        )
        left, right = (np.flatnonzero(tile == tile_id.as_py()) for tile_id in block_key)
        shingle_sets = table["shingles"].combine_chunks()
        intersection_sizes = count_overlaps(
            shingle_sets.take(left), shingle_sets.take(right)
        ).astype(np.int64)
        union_sizes = size[left, None] + size[right] - intersection_sizes
        adjacency = np.zeros((len(table), len(table)), bool)
        adjacency[np.ix_(left, right)] = (
            denominator * intersection_sizes >= numerator * union_sizes
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        match_counts = np.einsum("ij,j->i", adjacency, copies)
        result = {
            "node": node,
            "parent": node[label_components(adjacency)],
            "links": match_counts,
        }
        return pa.table(result).filter(match_counts > 0)

    schema = "node bigint, parent bigint, links bigint"
    return blocks.groupBy("left", "right").applyInArrow(multiply_block, schema)


def _assign_components(
    shingle_sets: DataFrame,
    equivalents: DataFrame,
    block_results: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``n_links`` and the component ``root`` for each shingle set that has a match."""
    roots = connected_components(block_results.filter("parent < node"), scratch)
    external_matches = scratch.keep(
        block_results.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(roots, "node", "left")
        .selectExpr("node AS stand_in", "links", "coalesce(root, node) AS root")
    )
    return scratch.keep(
        shingle_sets.join(equivalents, "node", "left")
        .withColumn("stand_in", F.coalesce("stand_in", "node"))
        .join(external_matches, "stand_in", "left")
        .selectExpr(
            "signature",
            "first_id",
            "coalesce(root, if(twin_links > 0, stand_in, node)) AS root",
            "zeroifnull(links) + zeroifnull(twin_links) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
