"""Tests for soft domain memberships and mixture sampling rates, using synthetic languages."""

from collections import Counter

import pytest

from riskglass.llm import queries
from riskglass.llm.domains import fit_domain_classifier
from riskglass.llm.mixing import MixtureConfig, fit_sampling_rates, resample_documents
from riskglass.sources.small import create_local_dataframe
from tests.llm import samples
from tests.llm.samples import (
    BLANK_DOCS,
    collect_row_counts,
    documents,
    generate_text,
    split_words,
)

LANGUAGES = {
    "north": ["sk", "jo", "ål"],
    "south": ["ta", "mi", "ro"],
    "west": ["wy", "dd", "ll"],
}


def generate_mixed_language_text(seed: object, **word_counts: int) -> str:
    return " ".join(
        generate_text((seed, lang), n, LANGUAGES[lang])
        for lang, n in word_counts.items()
    )


def totals(rates: list) -> dict[str, float]:
    return {
        domain: sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rates)
        for domain in rates[0].posteriors
    }


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (generate_mixed_language_text(n, **{lang: 50}), lang)
        for lang in LANGUAGES
        for n in range(5)
    ]
    rows += [(None, "north"), ("", "nowhere"), ("no domain", None)]
    return fit_domain_classifier(
        create_local_dataframe(spark, rows, "text string, domain string")
    )


def test_domain_memberships_are_proportional_to_token_counts(classifier):
    n_tokens, memberships = classifier.memberships(
        generate_mixed_language_text("new", north=3000, west=1000).encode()
    )
    assert classifier.domains == tuple(LANGUAGES) and n_tokens == 4000
    assert memberships == pytest.approx([0.75, 0, 0.25], abs=0.01)


def test_rates_meet_targets_with_only_mixed_domain_documents(spark, classifier):
    rows = [
        (
            n,
            generate_mixed_language_text(
                n, north=400 - 9 * n, south=50 + 9 * n, west=60 * (n % 3)
            ),
        )
        for n in range(40)
    ]
    rows += [
        rows[0],
        (None, generate_mixed_language_text("long", north=20_000, south=900)),
        *BLANK_DOCS,
    ]
    config = MixtureConfig(
        {"north": 5, "south": 4, "absent": 9}, other_weight=1, tokens=50_000
    )
    rates = fit_sampling_rates(documents(spark, rows), classifier, config).collect()
    assert totals(rates) == pytest.approx(
        {"north": 25_000, "south": 20_000, "west": 5000}, abs=5
    )
    assert Counter(row.n_tokens for row in rates) == Counter(
        len(split_words(text)) for _, text in rows
    )
    assert all(row.rate >= 0 and abs(row.n_copies - row.rate) < 1 for row in rates)
    assert [row.rate for row in rates if row.n_tokens == 0] == [0, 0, 0]


def test_infeasible_targets_are_approximated_within_rate_bounds(
    spark, classifier, caplog
):
    docs_df = documents(
        spark,
        [
            (1, generate_mixed_language_text(1, north=900)),
            (2, generate_mixed_language_text(2, south=100)),
        ],
    )
    rates_df = fit_sampling_rates(
        docs_df, classifier, MixtureConfig({"north": 0}, max_rate=3)
    )
    assert dict(rates_df.select("domain", "rate").collect()) == pytest.approx(
        {"north": 0, "south": 3}
    )
    assert "misses a target" in caplog.text


def test_upsamples_and_downsamples_rows_by_rate(spark, classifier):
    rows = [
        (n, generate_mixed_language_text(n, **{"south" if n < 100 else "north": 20}))
        for n in range(500)
    ]
    resampled_df = resample_documents(
        documents(spark, rows).selectExpr("*", "'old' AS rate"),
        classifier,
        MixtureConfig(),
    )
    domain_counts = dict(resampled_df.groupBy("domain").count().collect())
    assert domain_counts == pytest.approx({"north": 250, "south": 250}, rel=0.1)
    assert set(collect_row_counts(resampled_df, "doc_id", "copy_no").values()) == {1}
    samples.assert_other_columns_untouched(resampled_df)


def test_sample_corpus_matches_standard_weights(spark, medium_dir):
    rates = queries.mixing_rates(spark, medium_dir).collect()
    tokens_per_weight = sum(row.n_tokens for row in rates) / 5.1
    weights = {"en": 2, "de": 1, "es": 1, "fr": 1, "low_quality": 0.1}
    assert {
        domain: n / tokens_per_weight for domain, n in totals(rates).items()
    } == pytest.approx(weights, abs=1e-3)
