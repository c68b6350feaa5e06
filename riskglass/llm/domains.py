"""Estimate soft domain memberships with a naive Bayes classifier over byte trigrams.

Posteriors are computed per passage and averaged, weighted by word count. A text split evenly
between two domains therefore counts towards both, whereas a single document-level posterior would
assign it entirely to one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskglass.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    null_to_empty,
    select_texts,
)
from riskglass.llm.hashing import iter_text_chunks
from riskglass.llm.scratch import materialise
from riskglass.sources.small import collect_small

HASH_BITS = 16
ODD_MULTIPLIER = np.uint32(0x9E3779B1)
PASSAGE_BYTES = 256
# Fraction of each domain's probability mass distributed uniformly over all trigrams.
SMOOTHING = 0.01
# The classifier is serialised with every task at 256 KiB per domain, so more domains are rejected.
MAX_DOMAINS = 256
DEFAULT_DOMAIN = "all"


@dataclass(frozen=True)
class DomainClassifier:
    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def memberships(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the word count and the expected fraction of words in each domain."""
        byte_values = np.frombuffer(b" " + text + b" ", np.uint8)
        is_space = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
        is_word_start = is_space[:-2] & ~is_space[1:-1]
        if not is_word_start.any():
            return 0, np.exp(self.log_priors)
        passage_starts = np.arange(0, len(text), PASSAGE_BYTES)
        trigrams = _hash_trigrams(byte_values)
        word_counts = np.add.reduceat(is_word_start, passage_starts, dtype=np.int64)
        passage_log_likelihoods = [
            np.add.reduceat(row.take(trigrams), passage_starts)
            for row in self.log_likelihoods
        ]
        log_joint = self.log_priors[:, None] + passage_log_likelihoods
        odds = np.exp(log_joint - log_joint.max(axis=0))
        return (
            int(word_counts.sum()),
            odds @ (word_counts / odds.sum(axis=0)) / word_counts.sum(),
        )


def fit_domain_classifier(examples: DataFrame) -> DomainClassifier:
    """Fit a classifier on all rows of a labelled DataFrame with ``text`` and ``domain`` columns.

    Rows with a null domain or no words are ignored, and duplicate rows are each counted. If no
    rows remain, the classifier has the single domain "all".
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(2**HASH_BITS, np.int64))
        for chunk in iter_text_chunks(batches):
            for domain, text in zip(chunk["domain"].to_pylist(), _as_bytes(chunk)):
                np.add.at(
                    counts[domain],
                    _hash_trigrams(np.frombuffer(b" " + text + b" ", np.uint8)),
                    1,
                )
        column_names = ["domain", "gram", "n"]
        for domain, domain_counts in counts.items():
            trigrams = np.flatnonzero(domain_counts)
            yield pa.record_batch(
                [pa.repeat(domain, len(trigrams)), trigrams, domain_counts[trigrams]],
                column_names,
            )

    labelled = examples.select(
        F.col("domain").cast("string"), null_to_empty("text").alias("text")
    )
    trigram_counts = (
        labelled.filter(F.col("domain").isNotNull() & F.col("text").rlike(WORD_PATTERN))
        .mapInArrow(count_trigrams, "domain string, gram bigint, n bigint")
        .groupBy("domain", "gram")
        .agg(F.sum("n").alias("n"))
    )
    with materialise(trigram_counts) as table:
        domain_rows = collect_small(
            table.rows.select("domain").distinct(), MAX_DOMAINS, "domains"
        )
        arrow_counts = table.rows.toArrow()
    if not domain_rows:
        return DomainClassifier(
            (DEFAULT_DOMAIN,), np.zeros(1), np.zeros((1, 2**HASH_BITS), np.float32)
        )
    domains, domain_indices = np.unique(
        arrow_counts["domain"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(domains), 2**HASH_BITS))
    counts[domain_indices, arrow_counts["gram"].to_numpy()] = arrow_counts[
        "n"
    ].to_numpy()
    domain_totals = counts.sum(axis=1)
    likelihoods = (1 - SMOOTHING) * counts / domain_totals[
        :, None
    ] + SMOOTHING / 2**HASH_BITS
    return DomainClassifier(
        tuple(domains),
        np.log(domain_totals / domain_totals.sum()),
        np.log(likelihoods).astype(np.float32),
    )


def compute_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return each row's key, ``n_tokens`` (word count) and ``posteriors`` in domain order.

    Texts are not truncated. Null texts and texts without words get the priors.
    """

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            memberships = [classifier.memberships(text) for text in _as_bytes(chunk)]
            yield (
                chunk.select(list(DOC_KEY_COLUMNS))
                .append_column(
                    "n_tokens", pa.array([n for n, _ in memberships], pa.int64())
                )
                .append_column(
                    "posteriors",
                    pa.array([p for _, p in memberships], pa.list_(pa.float64())),
                )
            )

    schema = (
        "doc_id bigint, text_hash bigint, n_tokens bigint, posteriors array<double>"
    )
    return select_texts(docs).mapInArrow(classify, schema)


def _as_bytes(chunk: pa.RecordBatch) -> list[bytes]:
    return chunk["text"].cast(pa.large_binary()).to_pylist()


def _hash_trigrams(byte_values: np.ndarray) -> np.ndarray:
    widened = byte_values.astype(np.uint32)
    packed = widened[:-2] << 16 | widened[1:-1] << 8 | widened[2:]
    return (packed * ODD_MULTIPLIER >> np.uint32(32 - HASH_BITS)).astype(np.intp)
