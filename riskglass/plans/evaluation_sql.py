"""DuckDB reference SQL for the model evaluation queries."""

from riskglass.plans import fragments_sql as sql

_BUREAU_SCORED = f"""
    SELECT label, bureau_p AS p1 FROM ({sql.LABELLED_TEST}) JOIN ({sql.BUREAU}) USING (id)"""
BINARY_METRICS = (
    f"SELECT * EXCLUDE (mean_p1) FROM ({sql.quality(_BUREAU_SCORED, score='p1')})"
)

THRESHOLD_METRICS = sql.query(
    f"SELECT * EXCLUDE (model, margin) FROM ({sql.cuts(sql.scored('test', 'gbm'))})",
    test=sql.with_row_id(sql.LABELLED_TEST),
)

COMPARE_MODELS = sql.query(
    f"""SELECT * EXCLUDE (mean_p1)
    FROM ({sql.quality(sql.scored("unseen", "gbm", "glm"), "model, split_name")})""",
    unseen=sql.with_row_id(f"{sql.VALIDATION} UNION ALL {sql.LABELLED_TEST}"),
)

CUTOFF_TRANSFER = sql.query(
    f"""SELECT model, threshold, valid_f1,
        count(*) FILTER (margin >= cut AND label = 1) AS tp,
        count(*) FILTER (margin >= cut AND label = 0) AS fp,
        count(*) FILTER (margin < cut AND label = 0) AS tn,
        count(*) FILTER (margin < cut AND label = 1) AS fn, {sql.CLASSIFICATION_METRICS}
    FROM chosen LEFT JOIN ({sql.scored("test", "gbm", "glm")}) USING (model)
    GROUP BY model, threshold, valid_f1""",
    held_out=sql.with_row_id(sql.VALIDATION),
    test=sql.with_row_id(sql.LABELLED_TEST),
    chosen=f"""SELECT model, margin AS cut, threshold, f1 AS valid_f1
        FROM ({sql.cuts(sql.scored("held_out", "gbm", "glm"))}) WHERE is_best""",
)

GAINS_LIFT = sql.query(
    """SELECT model, band, count(*) AS n, sum(label)::BIGINT AS positives, avg(p1) AS mean_p1,
        avg(label) AS default_rate, avg(label) / nullif(defaulters / total, 0) AS lift,
        sum(sum(label)) OVER (PARTITION BY model ORDER BY band) / nullif(defaulters, 0) AS captured
    FROM banded GROUP BY model, band, defaulters, total""",
    test=sql.with_row_id(sql.LABELLED_TEST),
    banded=f"""SELECT *, count(*) OVER (PARTITION BY model) AS total,
        sum(label) OVER (PARTITION BY model) AS defaulters,
        (1 + 10 * (rank() OVER (PARTITION BY model ORDER BY margin DESC) - 1) // total)::INT AS band
        FROM ({sql.scored("test", "gbm", "glm")})""",
)

METRICS_BY_BRANCH = sql.query(
    f"""SELECT model, branch, n, positives, mean_p1, mse, auc
    FROM ({sql.quality(sql.scored("settled", "gbm", "glm"), "model, branch")})""",
    settled=sql.with_row_id(sql.LABELLED_REQUESTS),
)

EARLY_STOPPING = sql.query(
    """SELECT h.*, h.tree_no = stop.tree_no AS is_stop, h.tree_no <= stop.best_tree AS is_kept
    FROM history h, (FROM history ORDER BY if(tree_no - best_tree = 5, tree_no, NULL) NULLS LAST,
        tree_no DESC LIMIT 1) stop""",
    held_out=sql.with_row_id(sql.VALIDATION),
    staged=f"""SELECT tree_no, label,
        1 / (1 + exp(-sum(prediction) OVER (PARTITION BY rid ORDER BY tree_no))) AS p1
        FROM ({sql.leaves_reached("held_out", "gbm_long")}) JOIN held_out USING (rid)""",
    losses=f"SELECT tree_no, avg({sql.LOG_LOSS}) AS valid_logloss FROM staged GROUP BY tree_no",
    history="""SELECT a.*, first(b.tree_no ORDER BY b.valid_logloss, b.tree_no) AS best_tree
        FROM losses a JOIN losses b ON b.tree_no <= a.tree_no GROUP BY ALL""",
)

GROUP_FAIRNESS = sql.query(
    """SELECT model, attribute, group_code, n, approval_rate,
        approval_rate / nullif(first(approval_rate) OVER (
            PARTITION BY model, attribute ORDER BY n DESC, group_code NULLS LAST), 0) impact_ratio,
        false_positive_rate, false_negative_rate
    FROM rates""",
    test=sql.with_row_id(sql.TEST),
    rates=f"""SELECT model, feature AS attribute, cat_value::INT AS group_code, count(*) AS n,
            avg((p1 < 0.5)::INT) AS approval_rate,
            avg((p1 >= 0.5)::INT) FILTER (label = 0) AS false_positive_rate,
            avg((p1 < 0.5)::INT) FILTER (label = 1) AS false_negative_rate
        FROM ({sql.scored("test", "gbm", "glm")})
        JOIN ({sql.unpivot_features("test", ["sex", "education", "marriage"])}) USING (rid) GROUP BY ALL""",
)

MODEL_SWAP_SETS = sql.query(
    f"""SELECT node_id AS leaf_id, (a.p1 >= 0.5)::INT gbm_predict, (b.p1 >= 0.5)::INT glm_predict,
        count(*) AS n, count(a.label) AS n_labelled, count(*) FILTER (a.label = 1) AS positives,
        avg(a.p1) AS mean_gbm_p1, avg(b.p1) AS mean_glm_p1
    FROM ({sql.scored("test", "gbm")}) a JOIN ({sql.scored("test", "glm")}) b USING (rid)
    JOIN ({sql.leaves_reached("test", "surrogate")}) USING (rid) GROUP BY ALL""",
    test=sql.with_row_id(sql.TEST),
)
