"""Tests for the toxicity classifier on held-out rows, using synthetic insults."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskglass.llm import corpus, queries
from riskglass.llm.linear import fit_sparse_logistic, sigmoid
from riskglass.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from riskglass.sources.small import create_local_dataframe
from tests import brute_force
from tests.llm import samples
from tests.llm.samples import BLANK_DOCS, collect_row_counts, documents, generate_text

INSULTS = ("blorgwit", "snarfhead", "quaggling")


def comment(n: int) -> str:
    return f"{generate_text(n, 30)} {INSULTS[n % 3] if n % 4 == 0 else ''} {generate_text(-n, 30)}"


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int").selectExpr(
        "*", "'x' AS text"
    )


@pytest.fixture(scope="module")
def training(spark):
    docs_df = documents(
        spark, [(n, comment(n)) for n in [*range(160), 0, 0]] + BLANK_DOCS
    )
    edge_cases = [(None, 1), (1, None), (2, 7), (4, 0), (5000, 1), (901, 0), (902, 0)]
    return docs_df, labels(
        spark, [(n, int(n % 4 == 0)) for n in range(160)] + edge_cases
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_drops_only_toxic_documents_on_unseen_data(spark, model):
    toxic_rows = [(n, comment(n)) for n in (400, 404, 408, 408)]
    toxic_rows += [
        (None, f"{generate_text(1, 20)} SNARFHEADS!!"),
        (1, " ".join(map(comment, range(0, 4000, 4)))),
    ]
    clean_rows = [(n, comment(n)) for n in (401, 402, 402)] + [
        (1, generate_text(2, 100_000)),
        *BLANK_DOCS,
    ]
    clean_df = drop_toxic(documents(spark, toxic_rows + clean_rows), model)
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(clean_rows)
    samples.assert_other_columns_untouched(clean_df)


def test_blank_documents_get_intercept_only_score(spark, model):
    scored_df = score_toxicity(
        documents(spark, BLANK_DOCS).selectExpr("*", "'x' AS score"), model
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [sigmoid(model.intercept)] * 3
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "known, score", [([], 0.25), ([(0, 1)], 0.5), ([(1, 0), (2, 0)], 0.125)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, training, known, score
):
    model = fit_toxicity(training[0], labels(spark, known))
    assert score_toxicity(training[0], model).first().score == pytest.approx(score)


def test_held_out_labels_do_not_leak_into_training(training):
    docs_df, labels_df = training
    relabelled_df = labels_df.withColumn(
        "toxic", F.when(corpus.held_out(), 1).otherwise(F.col("toxic"))
    )
    baseline, retrained = (
        corpus.train_toxicity_model(docs_df, df) for df in (labels_df, relabelled_df)
    )
    assert np.array_equal(baseline.grams, retrained.grams) and np.allclose(
        baseline.weights, retrained.weights
    )


def test_sample_corpus_meets_held_out_auc_and_accuracy_thresholds(spark, medium_dir):
    scored_df = queries.toxicity_scores(spark, medium_dir)
    held_out_df = scored_df.join(
        corpus.read_table(spark, medium_dir, "labels"), "doc_id"
    ).where("held_out")
    held_out_pdf = held_out_df.toArrow().to_pandas()
    assert brute_force.auc(held_out_pdf.score, held_out_pdf.toxic) > 0.8
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.95


def test_solver_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 12)) * (rng.random((300, 12)) < 0.3)
    targets = (rng.random(300) < sigmoid(3 * features[:, 0] - 1)).astype(float)
    nonzero_idx = np.nonzero(features)
    weights, intercept = fit_sparse_logistic(
        *nonzero_idx, features[nonzero_idx], targets, 12, penalty=0.5
    )
    residuals = sigmoid(features @ weights + intercept) - targets
    assert (
        np.abs([residuals.sum(), *(residuals @ features + 0.5 * weights)]).max() < 1e-3
    )
