"""Load a credit card lender's data and stored models from a directory of Parquet tables."""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskglass.models.base import Model
from riskglass.models.logistic import LogisticModel
from riskglass.models.trees import NODE_SCHEMA, TreeModel
from riskglass.operators import records
from riskglass.predictors import Predictor, validate_predictors, select_predictors
from riskglass.sources.folders import Folder
from riskglass.sources.saved_models import load_model
from riskglass.sources.small import collect_small
from riskglass.sources.tables import Table

TARGET = "default_payment_next_month"
PAYMENT_STATUSES = ("pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6")

PREDICTORS = (
    Predictor("limit_bal", "double"),
    Predictor("sex", "int", categorical=True),
    Predictor("education", "int", categorical=True),
    Predictor("marriage", "int", categorical=True),
    Predictor("age", "int"),
    *(Predictor(status, "int", categorical=True) for status in PAYMENT_STATUSES),
    Predictor("bill_amt1", "double"),
    Predictor("bill_amt2", "double"),
    Predictor("pay_amt1", "double"),
    Predictor("pay_amt2", "double"),
    Predictor("branch", "string", categorical=True),
)
PREDICTORS_BY_NAME = {predictor.name: predictor for predictor in PREDICTORS}

ACCOUNT_COLUMN_TYPES = {
    "id": "bigint",
    **{p.name: p.data_type for p in PREDICTORS},
    TARGET: "int",
}
REQUEST_SCHEMA = (
    "request_id bigint, id bigint, requested_at timestamp_ntz, received_at timestamp_ntz, "
    + ", ".join(f"{predictor.name} {predictor.data_type}" for predictor in PREDICTORS)
)
REPORT_SCHEMA = "request_id bigint, reported_at timestamp_ntz, defaulted int"

MAX_SPECS = 10_000


def get_account_predictors(accounts_df: DataFrame) -> list[Predictor]:
    """Return the predictors for training a new model: all columns except the id and the target."""
    categorical_columns = [
        predictor.name for predictor in PREDICTORS if predictor.categorical
    ]
    return select_predictors(
        accounts_df, exclude=("id", TARGET), as_categorical=categorical_columns
    )


class CreditBook:
    """Tables and models in ``data_dir``, where each table is a ``<name>.parquet`` file or directory.

    If ``model_dir`` is given, the model saved there overrides the stored boosted model.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, model_dir: str | None = None
    ):
        self.spark = spark
        self._model_dir = model_dir
        self.folder = Folder(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._location(name).path)

    def records(self, name: str) -> DataFrame:
        """Read a table and validate the schema of its predictor columns."""
        df = self.table(name)
        validate_predictors(df, PREDICTORS)
        return df

    def stream(
        self, name: str, schema: str, files_per_batch: int = 10_000
    ) -> DataFrame:
        """Read a table as a stream of its existing and new files, regardless of file age."""
        location = self._location(name)
        glob_pattern = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.folder.path)
            + f"/{{{name}.parquet}}"
        )
        reader = self.spark.readStream.schema(schema)
        reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
        # The file source requires a directory or a glob, so pass a single file as a glob.
        return reader.parquet(glob_pattern if location.is_file() else location.path)

    @cached_property
    def past_accounts(self) -> DataFrame:
        """Historical accounts used for training. May contain duplicate rows and ids."""
        return self.records("credit_train")

    @cached_property
    def predictors(self) -> list[Predictor]:
        return get_account_predictors(self.past_accounts)

    @cached_property
    def accounts(self) -> DataFrame:
        """Current accounts, one row per id."""
        return self.records("credit_test")

    @cached_property
    def spread_accounts(self) -> DataFrame:
        """Current accounts, repartitioned if small to parallelize expensive per-row work."""
        return records.repartition_if_small(self.accounts)

    @cached_property
    def labelled_accounts(self) -> DataFrame:
        return records.filter_labelled(self.accounts, TARGET)

    @cached_property
    def training_rows(self) -> DataFrame:
        """Historical accounts with a known ``label``, plus their ``split_name``."""
        return records.with_split(records.filter_labelled(self.past_accounts, TARGET))

    @cached_property
    def can_teach(self) -> bool:
        """Whether the training split contains both classes (default and non-default)."""
        return records.has_both_classes(records.filter_train_split(self.training_rows))

    @cached_property
    def validation_rows(self) -> DataFrame:
        return self.training_rows.filter(F.col("split_name") == "valid")

    @cached_property
    def deliveries(self) -> DataFrame:
        """Raw requests, including duplicate deliveries."""
        return self.records("score_requests")

    @cached_property
    def delivery_stream(self) -> DataFrame:
        return self.stream("score_requests", REQUEST_SCHEMA)

    @cached_property
    def requests(self) -> DataFrame:
        return records.once_each(self.deliveries)

    @cached_property
    def settled_requests(self) -> DataFrame:
        """Requests with a known outcome, with the latest outcome as ``label``."""
        outcomes_df = records.get_latest_outcomes(self.table("request_outcomes"))
        return self.requests.join(outcomes_df, "request_id")

    @cached_property
    def bureau_scores(self) -> DataFrame:
        return records.get_latest_bureau_scores(self.table("bureau_scores"))

    @cached_property
    def specs(self) -> list[Row]:
        return collect_small(
            self.table("feature_specs"), MAX_SPECS, "predictor descriptions"
        )

    @property
    def expected_signs(self) -> dict[str, int]:
        """Expected monotonicity of risk per predictor: 1 if non-decreasing, -1 if non-increasing."""
        non_string_columns = [
            predictor.name
            for predictor in PREDICTORS
            if predictor.data_type != "string"
        ]
        signs = {spec.feature: spec.expected_sign for spec in self.specs}
        return {name: signs[name] for name in non_string_columns if signs.get(name)}

    @property
    def reason_texts(self) -> dict[str, str]:
        return {spec.feature: spec.reason_text for spec in self.specs}

    def tree_model(self, name: str) -> TreeModel:
        paths = [self._location(table).path for table in ("tree_splits", "tree_leaves")]
        nodes_df = self.spark.read.schema(f"model_name string, {NODE_SCHEMA}").parquet(
            *paths
        )
        return TreeModel.from_table(
            nodes_df.filter(F.col("model_name") == name), PREDICTORS
        )

    @cached_property
    def gbm(self) -> TreeModel:
        if self._model_dir:
            return load_model(Table(Folder(self.spark, self._model_dir)), PREDICTORS)
        return self.tree_model("gbm")

    @cached_property
    def surrogate(self) -> TreeModel:
        return self.tree_model("surrogate")

    @cached_property
    def glm(self) -> LogisticModel:
        return LogisticModel.from_table(self.table("glm_terms"), PREDICTORS)

    @property
    def models(self) -> dict[str, Model]:
        """The boosted and logistic models, keyed by name."""
        return {"gbm": self.gbm, "glm": self.glm}

    def model(self, name: str) -> Model:
        return self.glm if name == "glm" else self.tree_model(name)

    def _location(self, name: str) -> Folder:
        return self.folder / f"{name}.parquet"
