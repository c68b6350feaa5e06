"""Tests for fitting additive models on large datasets without caching feature vectors."""

import numpy as np

from riskglass.training import additive
from tests.made_up import FEW_PREDICTORS, make_labelled_accounts


def test_newton_solver_effects_match_mllib(spark, monkeypatch):
    accounts_df = make_labelled_accounts(spark, 3000)

    def compute_effects() -> np.ndarray:
        scored_df = additive.fit_additive(accounts_df, FEW_PREDICTORS).score(
            accounts_df
        )
        return np.array([[*row.effects, row.margin] for row in scored_df.collect()])

    mllib_effects = compute_effects()
    monkeypatch.setattr(additive, "MAX_VECTOR_BYTES", 0)
    monkeypatch.setattr(additive, "fit_logistic", None)
    np.testing.assert_allclose(compute_effects(), mllib_effects, atol=1e-4)
