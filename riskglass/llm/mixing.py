"""Resample a corpus to target domain weights using soft domain memberships.

A document with n tokens, posteriors p and sampling rate r adds r * n * p to the expected token
totals per domain. Rates are fitted by accelerated projected gradient descent to minimise the
squared errors between totals and targets, each divided by the domain's available tokens. Weighting
rate changes by token count makes a step size of 1 safe and simplifies the gradient: each rate moves
by the posterior-weighted mean of the domains' relative shortfalls, then is clipped to [0, max_rate].

Each step makes one pass over the posteriors table and returns one value per domain and task. Rates
are not stored between passes: tasks replay the earlier steps, so any task can be retried.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskglass.llm.documents import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    pack_rows,
    unpack_rows,
)
from riskglass.llm.domains import DomainClassifier, compute_domain_posteriors
from riskglass.llm.scratch import materialise, hash_to_unit_interval

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain mixture and convergence settings.

    Tokens are allocated in proportion to ``weights``; unlisted domains use ``other_weight``.
    ``tokens`` is the target size and defaults to the corpus size. ``max_rate`` caps the expected
    number of copies of a document. Fitting stops when every total is within ``tolerance`` (as a
    fraction of the mixture size) of its target, when the totals stall, or after ``max_steps``.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0
    tokens: float | None = None
    max_rate: float = math.inf
    tolerance: float = 1e-4
    max_steps: int = 200
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                [
                    *self.weights.values(),
                    self.other_weight,
                    self.tokens or 0,
                    self.max_rate,
                ]
            )
            < 0
        ):
            raise ValueError("weights, tokens and rates cannot be negative")

    def targets(
        self, domains: Sequence[str], available_tokens: np.ndarray
    ) -> np.ndarray:
        """Return target token counts per domain, redistributing the weight of absent domains."""
        weights = np.array(
            [self.weights.get(domain, self.other_weight) for domain in domains]
        )
        weights = np.where(available_tokens >= 0.5, weights, 0)
        total_tokens = available_tokens.sum() if self.tokens is None else self.tokens
        return total_tokens * weights / (weights.sum() or 1)


def fit_sampling_rates(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Return each row's key, ``n_tokens``, ``domain``, ``posteriors``, ``rate`` and ``n_copies``.

    ``domain`` is the most likely domain, with ties broken by name. ``n_copies`` is the rate after
    unbiased, hash-based stochastic rounding. Null texts and texts without words get a rate of 0.
    Duplicate rows each contribute their tokens and get the same result. Ids may be null, other
    columns are ignored, and empty input produces an empty result. Infeasible targets are
    approximated as closely as the corpus allows, and a warning is logged.
    """
    with materialise(compute_domain_posteriors(docs, classifier)) as table:
        state = _run_descent(table.rows, classifier.domains, config)

        @F.arrow_udf("double")
        def compute_rates(posteriors: pa.Array) -> pa.Array:
            return pa.array(state.rates(state.matrix(posteriors)))

        domain_names = F.lit(list(classifier.domains))
        top_domain_index = F.array_position(
            "posteriors", F.array_max("posteriors")
        ).cast("int")
        uniform_draw = hash_to_unit_interval(
            F.xxhash64(F.lit(config.seed), *DOC_KEY_COLUMNS)
        )
        doc_rates = table.rows.select(
            *DOC_KEY_COLUMNS,
            "n_tokens",
            F.element_at(domain_names, top_domain_index).alias("domain"),
            F.map_from_arrays(domain_names, "posteriors").alias("posteriors"),
            F.when(F.col("n_tokens") > 0, compute_rates("posteriors"))
            .otherwise(0.0)
            .alias("rate"),
        )
        return materialise(
            doc_rates.withColumn("n_copies", F.floor(F.col("rate") + uniform_draw))
        ).rows


def resample_documents(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Resample rows using ``fit_sampling_rates``, adding ``domain``, ``rate`` and ``copy_no``."""
    sampled = fit_sampling_rates(docs, classifier, config).filter("n_copies > 0")
    sampling_plan = materialise(
        sampled.select(*DOC_KEY_COLUMNS, "domain", "rate", "n_copies").dropDuplicates(
            list(DOC_KEY_COLUMNS)
        )
    ).rows
    resampled = join_on_doc_key(pack_rows(docs), sampling_plan, "inner").withColumn(
        "copy_no", F.expr("explode(sequence(0L, n_copies - 1))")
    )
    return unpack_rows(
        resampled, **{name: F.col(name) for name in ("domain", "rate", "copy_no")}
    )


@dataclass
class _DescentState:
    """Gradient descent history, replayed to compute any document's sampling rate."""

    domains: int
    start: float
    ceiling: float = math.inf
    steps: list[tuple[np.ndarray, float]] = field(default_factory=list)

    def matrix(self, posteriors: pa.Array) -> np.ndarray:
        return posteriors.flatten().to_numpy().reshape(-1, self.domains)

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = prev_rates = np.full(len(posteriors), self.start)
        for shortfall, momentum in self.steps:
            lookahead = rates + momentum * (rates - prev_rates)
            prev_rates = rates
            rates = np.clip(lookahead + posteriors @ shortfall, 0, self.ceiling)
        return rates

    def totals(self, doc_posteriors: DataFrame) -> np.ndarray:
        """Return the expected token count per domain at the current rates."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(self.domains)
            for batch in batches:
                posteriors = self.matrix(batch["posteriors"])
                sums += (
                    self.rates(posteriors) * batch["n_tokens"].to_numpy()
                ) @ posteriors
            yield pa.record_batch([np.arange(self.domains), sums], ["domain", "tokens"])

        partial_sums = doc_posteriors.select("n_tokens", "posteriors").mapInArrow(
            sum_partition, "domain long, tokens double"
        )
        tokens_by_domain = dict(partial_sums.groupBy("domain").sum("tokens").collect())
        return np.array(
            [tokens_by_domain.get(domain, 0.0) for domain in range(self.domains)]
        )


def _run_descent(
    doc_posteriors: DataFrame, domains: Sequence[str], config: MixtureConfig
) -> _DescentState:
    available_tokens = _DescentState(len(domains), 1.0).totals(doc_posteriors)
    targets = config.targets(domains, available_tokens)
    initial_rate = min(targets.sum() / (available_tokens.sum() or 1), config.max_rate)
    state = _DescentState(len(domains), initial_rate, config.max_rate)
    abs_tolerance = config.tolerance * targets.sum()
    scale = np.maximum(available_tokens, 0.5)

    def compute_loss(totals: np.ndarray) -> float:
        return ((totals - targets) ** 2 / scale).sum()

    totals = prev_totals = initial_rate * available_tokens
    steps_since_restart = 0
    while (max_error := np.abs(totals - targets).max()) > abs_tolerance:
        stalled = (
            steps_since_restart > 1
            and np.abs(totals - prev_totals).max() < abs_tolerance / 100
        )
        if stalled or len(state.steps) == config.max_steps:
            logger.warning(
                "the mix misses a target by %.0f of %.0f tokens",
                max_error,
                targets.sum(),
            )
            break
        # Totals are linear in the rates, so the lookahead totals need no extra pass over the data.
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = totals + momentum * (totals - prev_totals)
        state.steps.append(((targets - lookahead) / scale, momentum))
        prev_totals, totals = totals, state.totals(doc_posteriors)
        steps_since_restart = (
            steps_since_restart + 1
            if compute_loss(totals) <= compute_loss(prev_totals) * (1 + 1e-12)
            else 0
        )
    return state
