"""Persist fitted models as self-describing tables that can be loaded from their folder alone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from riskglass.models.base import Model
from riskglass.models.logistic import LogisticModel
from riskglass.models.trees import TreeModel
from riskglass.predictors import Predictor
from riskglass.sources.tables import Table


def save_model(model: Model, table: Table) -> Table:
    """Save a boosted or logistic model along with its predictor definitions."""
    metadata = {"predictors": [asdict(predictor) for predictor in model.predictors]}
    return table.write(model.to_table(table.folder.spark), progress=metadata)


def load_model(table: Table, predictors: Sequence[Predictor] = ()) -> Model:
    """Load a saved model. ``predictors`` is only needed if the table's metadata lists none."""
    df = table.read()
    saved_predictors = [Predictor(**p) for p in table.progress().get("predictors", [])]
    model_cls = TreeModel if "tree_no" in df.columns else LogisticModel
    return model_cls.from_table(df, saved_predictors or predictors)
