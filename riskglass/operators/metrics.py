"""Binary classification metrics for scored records with a 0/1 ``label``.

Exact ranking metrics come from one *threshold table*: records are counted per distinct score, and
running totals give the confusion matrix at every threshold. No group has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskglass.functions.columns import log_loss, sigmoid, squared, negative_log_prob
from riskglass.models.trees import TreeModel
from riskglass.operators.joins import broadcast_if_small
from riskglass.operators.ordered import running_totals
from riskglass.sources.folders import WorkingTable, checkpoint

METRIC_COLUMNS = ("n", "positives", "auc", "gini", "logloss", "mse", "rmse")
# Histogram for approximate metrics: bins per unit of margin, and the range margins are clipped to.
CELLS_PER_MARGIN = 1024
MARGIN_RANGE = 20.0


def build_threshold_table(
    scored: DataFrame, by: Sequence[str] = (), score_col: str = "margin"
) -> DataFrame:
    """Return one row per group and distinct score, using that score as an inclusive threshold.

    ``positives`` and ``negatives`` count the records with this score, and ``tp`` and ``fp`` count
    those at or above it. ``cut_no`` starts at 1 for the highest score.
    """
    counts = _count_classes(scored, by, F.col(score_col), score_col).withColumn(
        "cuts", F.lit(1)
    )
    cumulative = running_totals(
        counts, by, [F.desc("score")], ["positives", "negatives", "cuts"]
    )
    return _with_confusion(cumulative.withColumnRenamed("running_cuts", "cut_no"))


def quality(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``METRIC_COLUMNS`` and ``mean_p1`` per group. Tied scores count half towards AUC."""
    p1 = F.col("p1")
    positives = F.col("positives")
    negatives = F.col("negatives")
    n = F.sum(positives + negatives)

    def weighted_mean(if_positive: Column, if_negative: Column) -> Column:
        return F.sum(positives * if_positive + negatives * if_negative) / n

    auc = _auc()
    mse = weighted_mean(squared(1 - p1), squared(p1))
    return thresholds.groupBy(*by).agg(
        F.zeroifnull(n).alias("n"),
        F.zeroifnull(F.sum(positives)).alias("positives"),
        auc.alias("auc"),
        (2 * auc - 1).alias("gini"),
        weighted_mean(negative_log_prob(p1), negative_log_prob(1 - p1)).alias(
            "logloss"
        ),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        weighted_mean(p1, p1).alias("mean_p1"),
    )


def binary_metrics(
    scored: DataFrame, by: Sequence[str] = (), score_col: str = "margin"
) -> DataFrame:
    """Compute AUC, Gini, log loss and squared error of ``p1`` per group, ranked by ``score_col``."""
    return quality(build_threshold_table(scored, by, score_col), by).select(
        *by, *METRIC_COLUMNS
    )


def select_best_thresholds(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``f1``, ``score`` and ``p1`` at each group's best F1. Ties go to the higher score."""
    best = thresholds.groupBy(*by).agg(_best_threshold().alias("best"))
    return best.filter(F.col("best").isNotNull()).select(*by, "best.*")


def threshold_metrics(scored: DataFrame) -> DataFrame:
    """Return confusion counts and rates at every threshold, flagging the one with the best F1."""
    thresholds = build_threshold_table(scored)
    is_best = (
        F.col("score") == select_best_thresholds(thresholds).select("score").scalar()
    )
    return thresholds.select(
        "cut_no",
        F.col("p1").alias("threshold"),
        *("tp", "fp", "tn", "fn", "precision", "recall", "f1"),
        is_best.alias("is_best"),
    )


def performance_report(scored: DataFrame, by: Sequence[str]) -> dict[str, DataFrame]:
    """Build summary ``metrics``, all p1 ``cut_offs`` and ``best_cut_offs`` for a few groups."""
    class_cols = "positives", "negatives", "total_positives", "total_negatives"
    count_cols = *class_cols, "cut_no", "tp", "fp", "tn", "fn"
    # Every report table reads the thresholds, so materialise them to compute running totals once.
    materialised = WorkingTable(
        build_threshold_table(scored, by, "p1").select(*by, "p1", "f1", *count_cols)
    )
    thresholds = materialised.rows.withColumn("score", F.col("p1"))
    best = checkpoint(
        select_best_thresholds(thresholds, by).select(*by, F.col("score").alias("best"))
    )
    cut_offs = thresholds.join(broadcast_if_small(best), list(by)).selectExpr(
        *by,
        "cut_no",
        "p1 AS threshold",
        "tp",
        "fp",
        "tn",
        "fn",
        "f1",
        "score = best AS is_best",
    )
    return {
        "metrics": quality(thresholds, by).select(*by, *METRIC_COLUMNS),
        "cut_offs": cut_offs,
        "best_cut_offs": cut_offs.filter("is_best").drop("is_best"),
    }


def transfer_cutoff(
    validation: DataFrame, test: DataFrame, by: str = "model"
) -> DataFrame:
    """Select each model's best threshold on the validation set and evaluate it on the test set."""
    best = select_best_thresholds(build_threshold_table(validation, [by]), [by])
    best = checkpoint(best.withColumnsRenamed({"p1": "threshold", "f1": "valid_f1"}))
    predicted_positive = F.col("margin") >= F.col("score")
    actual_positive = F.col("label") == 1
    conditions = {
        "tp": predicted_positive & actual_positive,
        "fp": predicted_positive & ~actual_positive,
        "tn": ~predicted_positive & ~actual_positive,
        "fn": ~predicted_positive & actual_positive,
    }
    counts = (
        test.join(F.broadcast(best), by)
        .groupBy(by)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    confusion = best.select(by, "threshold", "valid_f1").join(counts, by, "left")
    return _with_rates(confusion.fillna(0, list(conditions)))


def gains_table(scored: DataFrame, by: Sequence[str], num_bands: int = 10) -> DataFrame:
    """Compare predicted and observed defaults in equal bands, riskiest first. Ties share a band."""
    row_count = F.col("positives") + F.col("negatives")
    default_rate = F.sum("positives") / F.sum(row_count)
    overall_rate = F.first(F.expr("(tp + fn) / (tp + fp + tn + fn)"))
    return (
        build_threshold_table(scored, by)
        .groupBy(*by, risk_band(num_bands).alias("band"))
        .agg(
            F.sum(row_count).alias("n"),
            F.sum("positives").alias("positives"),
            (F.sum(row_count * F.col("p1")) / F.sum(row_count)).alias("mean_p1"),
            default_rate.alias("default_rate"),
            F.try_divide(default_rate, overall_rate).alias("lift"),
            F.max("recall").alias("captured"),
        )
    )


def risk_band(num_bands: int) -> Column:
    """Return a threshold row's 1-based band, from the fraction of records with a higher score."""
    return F.expr(
        f"int(1 + {num_bands} * (tp + fp - positives - negatives) div (tp + fp + tn + fn))"
    )


def approximate_metrics(
    scored: DataFrame,
    by: Sequence[str],
    auc_error: float = 0.002,
    f1_error: float = 0.005,
) -> DataFrame:
    """Estimate AUC and a near-optimal threshold in one pass, using a fixed histogram of margins.

    The histogram also gives error bounds. If a bound exceeds its tolerance, as when all scores
    fall into a few bins, fall back to the exact threshold table.
    """
    clipped = F.greatest(F.least("margin", F.lit(MARGIN_RANGE)), F.lit(-MARGIN_RANGE))
    bins = _count_classes(scored, by, F.floor(clipped * CELLS_PER_MARGIN), "margin")
    group = Window.partitionBy(*by)
    totals = {
        f"{prefix}_{column}": F.sum(column).over(window)
        for prefix, window in (
            ("running", group.orderBy(F.desc("score"))),
            ("total", group),
        )
        for column in ("positives", "negatives")
    }
    approx = checkpoint(
        _summarise_ranking_metrics(_with_confusion(bins.withColumns(totals)), by)
    )
    over_tolerance = approx.filter(
        (F.col("auc_slack") > auc_error) | (F.col("f1_slack") > f1_error)
    )
    if over_tolerance.isEmpty():
        return approx.drop("auc_slack", "f1_slack")
    # Distinct extreme margins can map to the same p1, so no threshold on p1 separates them.
    by_margin, by_p1 = (
        _summarise_ranking_metrics(build_threshold_table(scored, by, key), by)
        for key in ("margin", "p1")
    )
    group = F.struct(F.lit(0), *by).alias("group")
    ranking_metrics = by_margin.select(group, *by, "n", "positives", "auc")
    return ranking_metrics.join(by_p1.select(group, "threshold", "f1"), "group").drop(
        "group"
    )


def early_stopping_history(
    validation: DataFrame, model: TreeModel, patience: int = 5
) -> DataFrame:
    """Return the validation loss after each tree and mark the early stopping point.

    Training stops after ``patience`` trees without improvement, keeping trees up to the best one.
    """
    stages = F.posexplode(model.staged_margins()).alias("stage", "margin")
    staged = validation.select("label", stages)
    losses = staged.groupBy((F.col("stage") + 1).alias("tree_no")).agg(
        F.avg(log_loss(sigmoid("margin"))).alias("valid_logloss")
    )
    # Unpartitioned windows are safe here because there is only one row per tree.
    running_window = Window.orderBy("tree_no")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tree_no = F.col("tree_no")
    stage = F.struct("tree_no", "best_tree")
    stop_candidate = F.when(tree_no - F.col("best_tree") >= patience, stage)
    best_tree = F.min(F.struct("valid_logloss", "tree_no")).over(running_window)[
        "tree_no"
    ]
    stop = F.coalesce(
        F.min(stop_candidate).over(full_window), F.max(stage).over(full_window)
    )
    return (
        losses.withColumn("best_tree", best_tree)
        .withColumn("stop", stop)
        .withColumn("is_stop", tree_no == F.col("stop.tree_no"))
        .withColumn("is_kept", tree_no <= F.col("stop.best_tree"))
        .drop("stop")
    )


def _count_classes(
    scored: DataFrame, by: Sequence[str], bin_key: Column, score_col: str
) -> DataFrame:
    counts = scored.groupBy(*by, bin_key.alias("cell")).agg(
        F.min(score_col).alias("score"),
        F.min("p1").alias("p1"),
        (F.min(score_col) < F.max(score_col)).alias("mixed"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    return counts.drop("cell")


def _with_confusion(cumulative: DataFrame) -> DataFrame:
    counts = cumulative.withColumnsRenamed(
        {"running_positives": "tp", "running_negatives": "fp"}
    )
    return _with_rates(
        counts.selectExpr("*", "total_negatives - fp tn", "total_positives - tp fn")
    )


def _with_rates(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def _pair_fraction(pairs_sql: str) -> Column:
    return F.expr(
        f"try_divide(sum({pairs_sql}), first(double(total_positives) * total_negatives))"
    )


def _auc() -> Column:
    return _pair_fraction("negatives * (tp - positives / 2)")


def _best_threshold() -> Column:
    return F.max(F.struct("f1", "score", "p1"))


def _summarise_ranking_metrics(thresholds: DataFrame, by: Sequence[str]) -> DataFrame:
    auc, best = _auc(), _best_threshold()
    # At best, a threshold inside a bin includes all of its positives and none of its negatives.
    f1_upper_bound = F.expr(
        "if(mixed, try_divide(2 * tp, 2 * tp + fp - negatives + fn), f1)"
    )
    return thresholds.groupBy(*by).agg(
        F.sum(F.col("positives") + F.col("negatives")).alias("n"),
        F.sum("positives").alias("positives"),
        auc.alias("auc"),
        F.when(auc.isNotNull(), best["p1"]).alias("threshold"),
        F.when(auc.isNotNull(), best["f1"]).alias("f1"),
        _pair_fraction("if(mixed, negatives * (positives / 2), 0)").alias("auc_slack"),
        (F.max(f1_upper_bound) - best["f1"]).alias("f1_slack"),
    )
