"""Test logistic regression against a reference Newton solver on a dense matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskglass.models.logistic import LogisticModel
from riskglass.plans import fitting
from riskglass.predictors import Predictor
from riskglass.sources.book import PREDICTORS, CreditBook
from riskglass.training.logistic import fit_logistic, fit_ridge_path
from tests import brute_force
from tests.brute_force import is_missing, collect_rows


def build_standardised_features(rows: list[dict]) -> dict[str, np.ndarray]:
    terms = {"intercept": np.ones(len(rows))}
    for predictor in PREDICTORS:
        values = [row[predictor.name] for row in rows]
        if predictor.categorical:
            for level in sorted(set(values) - {None}):
                terms[f"{predictor.name}.{level}"] = np.array(
                    [v == level for v in values], float
                )
        else:
            x = np.array([np.nan if is_missing(value) else value for value in values])
            terms[predictor.name] = np.nan_to_num((x - np.nanmean(x)) / np.nanstd(x))
    return terms


def fit_reference_logistic(
    rows: list[dict], penalty: float
) -> tuple[dict[str, float], float]:
    terms = build_standardised_features(rows)
    x = np.column_stack(list(terms.values()))
    y = np.array([row["label"] for row in rows])
    ridge = penalty * (np.arange(len(terms)) > 0)

    def objective(w: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * y) * (x @ w)).mean() + ridge @ w**2 / 2

    w = np.zeros(len(terms))
    for _ in range(40):
        p = brute_force.sigmoid(x @ w)
        hessian = x.T * (p * (1 - p)) @ x / len(y) + np.diag(ridge)
        step = np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge * w)
        w = min((w - step / 2**halvings for halvings in range(12)), key=objective)
    return dict(zip(terms, w)), objective(w)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def book(request, spark) -> CreditBook:
    return CreditBook(spark, request.getfixturevalue(request.param))


def test_unpenalised_fit_approaches_minimum_loss(spark, book):
    model = LogisticModel.from_table(
        fitting.train_glm(spark, book.folder.path), PREDICTORS
    )
    rows = collect_rows(book.training_rows.filter("split_name = 'train'"))
    margins = [brute_force.margin(model, row) for row in rows]
    loss = brute_force.log_losses(margins, [row["label"] for row in rows]).mean()
    assert loss <= fit_reference_logistic(rows, 1e-12)[1] + 0.005

    reference_levels = {
        f"{p.name}.{min({row[p.name] for row in rows} - {None})}"
        for p in PREDICTORS
        if p.categorical
    }
    assert {term.term for term in model.terms} == set(
        build_standardised_features(rows)
    ) - reference_levels
    for term in model.terms:
        mean = np.mean([brute_force.term_value(term, row) for row in rows])
        assert np.isfinite(term.coefficient) and term.term_mean == pytest.approx(mean)


def test_ridge_path_converges_for_each_penalty(spark, book):
    path = fitting.glm_ridge_path(spark, book.folder.path).collect()
    rows = collect_rows(book.training_rows)
    for step, penalty in enumerate((0.1, 0.01, 0.001), start=1):
        coefficients, min_objective = fit_reference_logistic(rows, penalty)
        actual = [row for row in path if (row.step, row.penalty) == (step, penalty)]
        assert {row.term: row.coefficient for row in actual} == pytest.approx(
            coefficients, abs=0.001
        )
        assert actual[0].objective == pytest.approx(min_objective, rel=1e-9)


def test_fit_handles_single_class_and_constant_or_null_columns(odd):
    df = odd.training_rows.withColumns(
        {"age": F.lit(None).cast("int"), "limit_bal": F.lit(0.1), "sex": F.lit(1)}
    )
    one_class_df = df.withColumn("label", F.lit(1))
    for model in fit_logistic(df, PREDICTORS, penalty=0.01), fit_logistic(
        one_class_df, PREDICTORS
    ):
        terms = {term.term: term for term in model.terms}
        assert (
            all(np.isfinite(term.coefficient) for term in model.terms)
            and "sex.1" not in terms
        )
        assert terms["age"].term_mean == terms["age"].coefficient == 0
        assert terms["limit_bal"].coefficient == 0
    assert fit_ridge_path(one_class_df, PREDICTORS, [0.1]).isEmpty()


@pytest.mark.parametrize(
    "office, kind", [("'é ' || id % 3000", "string"), ("id % 3000 - 9", "int")]
)
def test_high_cardinality_predictor_has_one_term_per_level(spark, office, kind):
    df = spark.range(9000).selectExpr(
        f"CAST({office} AS {kind}) AS office", "int(pmod(hash(id % 3000), 2)) AS label"
    )
    model = fit_logistic(
        df, [Predictor("office", kind, True)], penalty=1e-5, drop_first=False
    )
    assert len(model.levels("office")) == 3000
    assert df.filter((model.margin() > 0).cast("int") != F.col("label")).isEmpty()
    unseen_df = spark.sql(
        f"SELECT CAST(col1 AS {kind}) AS office FROM VALUES (NULL), (77777)"
    )
    assert unseen_df.select(model.margin()).collect() == [(model.intercept,)] * 2
