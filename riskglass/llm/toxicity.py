"""A linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Each feature is scaled by how much more
likely it is in toxic text, so logistic regression regularises discriminative n-grams less than the
rest. Unlike word features, character n-grams also handle inflections and attached punctuation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskglass.llm.documents import (
    compute_once,
    null_to_empty,
    pack_rows,
    select_texts,
    unpack_rows,
)
from riskglass.llm.hashing import distinct, iter_text_chunks
from riskglass.llm.linear import fit_sparse_logistic, sigmoid
from riskglass.llm.scratch import (
    ScratchSpace,
    bounded_sample,
    configure_arrow_batch_size,
)

NGRAM_LENGTHS = (4, 5, 6)
HASH_BITS = 22
ODD_MULTIPLIER = np.uint32(0x9E3779B1)
# An n-gram feature saturates at one occurrence per this many characters. Binary presence features
# would make any long text look toxic, since some discriminative n-grams occur by chance.
SATURATION_CHARS = 700
# Additive smoothing: a document pseudocount for every n-gram, split in proportion to class size.
SMOOTHING = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed n-grams with their log-count ratios, and the linear model over the scaled features."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def features(self, batch: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's sparse feature vector as (indices, values)."""
        feature_index = np.full(2**HASH_BITS, -1, np.int32)
        feature_index[self.grams] = np.arange(len(self.grams))
        in_vocabulary = feature_index >= 0
        for ngrams, length in _hash_ngrams(batch):
            indices, counts = np.unique(
                feature_index[ngrams[in_vocabulary.take(ngrams)]], return_counts=True
            )
            yield indices, self.ratios[indices] * np.minimum(
                1, counts * SATURATION_CHARS / length
            )

    def scores(self, batch: pa.Array) -> np.ndarray:
        margins = np.array(
            [self.weights[indices] @ values for indices, values in self.features(batch)]
        )
        return sigmoid(margins + self.intercept)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 2048,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train on the full texts of a hash-based sample of at most ``max_examples`` labelled ids.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Labels other than 0 and 1, and those with a null
    id or no matching document, are ignored. Conflicting labels for an id resolve to 1, and rows are
    deduplicated. The top ``max_features`` n-grams by chi-squared statistic are selected, and the
    L2 ``penalty`` applies to the summed loss. Unless both classes are present, the model always
    predicts the smoothed fraction of toxic labels, which is 0.25 if there are no labels.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").try_cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    with ScratchSpace() as scratch:
        sampled_labels = bounded_sample(
            scratch.keep(valid_labels), max_examples, F.xxhash64("doc_id")
        )
        examples = scratch.keep(
            select_texts(docs).join(F.broadcast(sampled_labels), "doc_id").distinct()
        )
        n_examples, n_toxic = examples.select(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        top_ngrams = []
        if 0 < n_toxic < n_examples:
            top_ngrams = (
                _log_count_ratios(examples, n_examples - n_toxic, n_toxic)
                .limit(max_features)
                .collect()
            )
        model = ToxicityModel(
            grams=np.array([row.gram for row in top_ngrams], np.int64),
            ratios=np.array([row.ratio for row in top_ngrams]),
            weights=np.zeros(len(top_ngrams)),
            intercept=math.log((n_toxic + 0.5) / (n_examples - n_toxic + 1.5)),
        )
        return _fit_weights(model, examples, penalty) if top_ngrams else model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, computed from the text alone.

    Texts are not truncated. Null and empty texts score the same as a text with none of the model's
    n-grams. No rows are dropped, identical texts get the same score, and empty input returns no rows.
    """
    return unpack_rows(_pack_and_score(docs, model), score=F.col("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_toxicity`` scores below the threshold, unchanged."""
    return unpack_rows(_pack_and_score(docs, model).filter(F.col("score") < threshold))


def _pack_and_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array(model.scores(batch))

    configure_arrow_batch_size(docs.sparkSession)
    return compute_once(pack_rows(docs), score=score(null_to_empty("row.text")))


def _hash_ngrams(batch: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each text's n-gram hashes and length, lowercased and with single spaces around words."""
    for raw_text in batch.cast(pa.large_binary()):
        text = " ".join(
            ["", *raw_text.as_py().decode(errors="replace").lower().split(), ""]
        )
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        hashes = code_points * ODD_MULTIPLIER
        ngram_hashes = []
        for length in range(2, max(NGRAM_LENGTHS) + 1):
            hashes = (hashes[:-1] ^ code_points[length - 1 :]) * ODD_MULTIPLIER
            if length in NGRAM_LENGTHS:
                ngram_hashes.append(hashes)
        yield np.concatenate(ngram_hashes) >> np.uint32(32 - HASH_BITS), len(
            code_points
        )


def _log_count_ratios(examples: DataFrame, n_clean: int, n_toxic: int) -> DataFrame:
    """Compute the log-count ``ratio`` of each ``gram``, sorted by descending chi-squared statistic."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros((2, 2**HASH_BITS), np.int32)
        for batch in batches:
            for (ngrams, _), label in zip(
                _hash_ngrams(batch["text"]), batch["label"].to_pylist()
            ):
                doc_counts[int(label), distinct(ngrams)] += 1
        seen = np.flatnonzero(doc_counts.any(axis=0))
        yield pa.record_batch(
            [seen, doc_counts[0, seen], doc_counts[1, seen]], ["gram", "clean", "toxic"]
        )

    n_examples = n_clean + n_toxic
    clean_freq = F.sum("clean") / n_clean
    toxic_freq = F.sum("toxic") / n_toxic
    overall_freq = (F.sum("clean") + F.sum("toxic")) / n_examples
    return (
        examples.mapInArrow(count_doc_frequencies, "gram bigint, clean int, toxic int")
        .groupBy("gram")
        .agg(
            F.log(
                (toxic_freq + SMOOTHING / n_examples)
                / (clean_freq + SMOOTHING / n_examples)
            ).alias("ratio"),
            F.try_divide(
                F.pow(toxic_freq - clean_freq, 2), overall_freq * (1 - overall_freq)
            ).alias("dependence"),
        )
        .filter("dependence > 0")
        .orderBy(F.desc("dependence"), "gram")
    )


def _fit_weights(
    model: ToxicityModel, examples: DataFrame, penalty: float
) -> ToxicityModel:
    """Fit the linear model on the driver. Both the example and feature counts are bounded."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            indices, values = zip(*model.features(chunk["text"]))
            yield (
                chunk.select(["doc_id", "label"])
                .append_column("positions", pa.array(indices, pa.list_(pa.int32())))
                .append_column("values", pa.array(values).cast(pa.list_(pa.float32())))
            )

    schema = "doc_id bigint, label double, positions array<int>, values array<float>"
    training_table = examples.mapInArrow(vectorise, schema).toArrow().sort_by("doc_id")
    weights, intercept = fit_sparse_logistic(
        pc.list_parent_indices(training_table["positions"]).to_numpy(),
        pc.list_flatten(training_table["positions"]).to_numpy(),
        pc.list_flatten(training_table["values"]).to_numpy(),
        training_table["label"].to_numpy(),
        len(model.grams),
        penalty,
    )
    return replace(model, weights=weights, intercept=intercept)
