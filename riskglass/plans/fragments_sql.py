"""DuckDB SQL fragments shared by the ``*_sql`` modules.

These reference implementations follow the definitions directly (node-by-node tree traversal, subset
enumeration) and are independent of the Spark jobs. Each takes a relation keyed by ``rid``, by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from riskglass.sources.book import (
    ACCOUNT_COLUMN_TYPES,
    PREDICTORS_BY_NAME,
    PREDICTORS,
    TARGET,
)

PREDICTOR_LIST = ", ".join(PREDICTORS_BY_NAME)
NUMERIC_FEATURES = [
    predictor.name for predictor in PREDICTORS if not predictor.categorical
]
CATEGORICAL_FEATURES = [
    predictor.name for predictor in PREDICTORS if predictor.categorical
]
FEATURES = "(VALUES {}) AS features(feature, bit, categorical)".format(
    ", ".join(
        f"('{p.name}', {1 << index}, {p.categorical})"
        for index, p in enumerate(PREDICTORS)
    )
)

LABEL = f"CASE WHEN {TARGET} IN (0, 1) THEN {TARGET} END"
SPLIT_NAME = (
    "if(('0x' || md5('12345:' || id)[:8])::BIGINT / 4294967296 < 0.7, 'train', 'valid')"
)
LOG_LOSS = "-ln(greatest(if(label = 1, p1, 1 - p1), 1e-15))"
CLASSIFICATION_METRICS = """tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1"""
_INTERCEPT = "(SELECT sum(coefficient) FROM glm_terms WHERE kind = 'intercept')"
# Evaluates to NULL for missing values and levels that the split does not list.
_GOES_LEFT = """CASE WHEN threshold IS NOT NULL THEN num_value < threshold
    WHEN list_contains(left_levels, cat_value) THEN true
    WHEN list_contains(right_levels, cat_value) THEN false END"""

TRAIN = f"SELECT *, {LABEL} AS label, {SPLIT_NAME} AS split_name FROM credit_train"
TEST = f"SELECT *, {LABEL} AS label, 'test' AS split_name FROM credit_test"
LABELLED_TEST = f"{TEST} WHERE label IS NOT NULL"
VALIDATION = f"{TRAIN} WHERE label IS NOT NULL AND split_name = 'valid'"
REQUESTS = "SELECT DISTINCT * FROM score_requests"
LABELLED_REQUESTS = f"""
    SELECT * FROM ({REQUESTS}) JOIN (
        SELECT request_id, first(defaulted ORDER BY reported_at DESC, defaulted DESC) AS label
        FROM request_outcomes WHERE defaulted IN (0, 1) GROUP BY request_id
    ) USING (request_id)"""
BUREAU = """
    SELECT id, bureau_p, scored_at::DATE AS scored_day FROM bureau_scores
    WHERE bureau_p BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY scored_at DESC NULLS LAST, bureau_p DESC) = 1
"""

INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = INTEGER_PATTERN + "([.][0-9]+)?([eE][+-]?[0-9]+)?"
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
CSV_FIELDS = f"""
    SELECT file_name, folder, list_transform(
        regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1),
        lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM credit_csv ANTI JOIN (FROM credit_csv WHERE line_no = 1) USING (file_name, line_text)
    WHERE regexp_full_match(line_text || ',', '({_FIELD_PATTERN}){{{len(ACCOUNT_COLUMN_TYPES)}}}')"""
CSV_RECORDS = "SELECT file_name, folder, {} FROM ({}) WHERE fields[1] IS NOT NULL AND {}".format(
    ", ".join(
        f"TRY_CAST(fields[{index}] AS {dtype}) AS {name}"
        for index, (name, dtype) in enumerate(ACCOUNT_COLUMN_TYPES.items(), start=1)
    ),
    CSV_FIELDS,
    " AND ".join(
        f"""(fields[{index}] IS NULL OR TRY_CAST(fields[{index}] AS {dtype}) IS NOT NULL AND
        regexp_full_match(fields[{index}], '{DECIMAL_PATTERN if dtype == "double" else INTEGER_PATTERN}'))"""
        for index, dtype in enumerate(ACCOUNT_COLUMN_TYPES.values(), start=1)
        if dtype != "string"
    ),
)


def query(select_sql: str, **ctes: str) -> str:
    """Build a query with materialised CTEs, so that each is evaluated once."""
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED ({body})" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\n{select_sql}"


def with_row_id(source_sql: str) -> str:
    return f"SELECT row_number() OVER () AS rid, * FROM ({source_sql})"


def unpivot_features(
    records: str, features: Sequence[str] = tuple(PREDICTORS_BY_NAME)
) -> str:
    """Unpivot to one row per ``rid`` and ``feature``, with ``num_value`` or ``cat_value``."""
    return " UNION ALL ".join(f"""SELECT rid, '{name}' AS feature,
            {f"if(isfinite({name}::DOUBLE), {name}, NULL)" if name in NUMERIC_FEATURES else "NULL"}::DOUBLE
            AS num_value, {name if name in CATEGORICAL_FEATURES else "NULL"}::VARCHAR AS cat_value
        FROM {records}""" for name in features)


def deciles(
    records: str, features: Sequence[str] = NUMERIC_FEATURES, distinct: bool = False
) -> str:
    return f"""
        SELECT feature, decile::INT AS decile, (len(sorted) - 1) * decile AS tenths,
            sorted[tenths // 10 + 1] AS below, sorted[(tenths + 9) // 10 + 1] AS above,
            below + (above - below) * (tenths % 10) / 10 AS num_value
        FROM (
            SELECT feature, list_sort(list({"DISTINCT" if distinct else ""} num_value)
                FILTER (num_value IS NOT NULL)) AS sorted
            FROM ({unpivot_features(records, features)}) GROUP BY feature
        ), range(11) AS deciles(decile)"""


def grid(records: str, features: Sequence[str] = tuple(PREDICTORS_BY_NAME)) -> str:
    """Build the grid points for each feature, with a unique ID in ``point``."""
    return f"""
        SELECT row_number() OVER () AS point, *, (row_number() OVER (
            PARTITION BY feature ORDER BY num_value,
            if(feature = 'branch', NULL, TRY_CAST(cat_value AS INT)), cat_value NULLS LAST
        ) - 1)::INT AS grid_pos
        FROM (
            SELECT feature, num_value, cat_value FROM ({unpivot_features(records, CATEGORICAL_FEATURES)})
            UNION SELECT feature, num_value, NULL FROM ({deciles(records)})
            WHERE num_value IS NOT NULL
        ) WHERE feature IN {list(features)}"""


def nodes(model: str) -> str:
    return f"""
        WITH RECURSIVE own AS (
            FROM (FROM tree_splits UNION ALL BY NAME FROM tree_leaves) WHERE model_name = '{model}'
        ), placed AS (
            SELECT node_id, NULL::BIGINT AS parent_id, NULL::BOOL AS is_left, 0 AS depth,
                cover AS root_cover, []::BIGINT[] AS lineage
            FROM own ANTI JOIN (SELECT unnest([left_child, right_child]) AS node_id FROM own)
            USING (node_id)
            UNION ALL
            SELECT if(side, left_child, right_child), node_id, side, depth + 1, root_cover,
                list_append(lineage, if(side, left_child, right_child))
            FROM placed JOIN tree_splits USING (node_id), (VALUES (true), (false)) AS sides(side)
        ) FROM own JOIN placed USING (node_id)"""


def traverse_trees(records: str, model: str) -> str:
    """Select every node each record visits, with its path and count of default-direction steps."""
    numeric_cases = " ".join(
        f"WHEN '{x}' THEN if(isfinite({x}::DOUBLE), {x}, NULL)"
        for x in NUMERIC_FEATURES
    )
    categorical_cases = " ".join(
        f"WHEN '{x}' THEN {x}::VARCHAR" for x in CATEGORICAL_FEATURES
    )
    return f"""
        WITH RECURSIVE visited AS (
            SELECT rid, node_id, '' AS path, 0 AS default_steps, false AS by_default
            FROM {records}, (SELECT node_id FROM ({nodes(model)}) WHERE depth = 0)
            UNION ALL
            SELECT rid, if(goes_left, left_child, right_child),
                ltrim(path || '/' || split_feature || if(goes_left, ':L', ':R'), '/'),
                default_steps + (answer IS NULL)::INT, answer IS NULL
            FROM (
                SELECT visited.*, left_child, right_child, split_feature,
                    CASE split_feature {numeric_cases} END AS num_value,
                    CASE split_feature {categorical_cases} END AS cat_value, {_GOES_LEFT} AS answer,
                    coalesce(answer, na_direction = 'LEFT') AS goes_left
                FROM visited JOIN tree_splits USING (node_id)
                JOIN (SELECT rid, {PREDICTOR_LIST} FROM {records}) USING (rid)
            )
        ) FROM visited"""


def leaves_reached(records: str, model: str) -> str:
    return f"FROM ({traverse_trees(records, model)}) JOIN tree_leaves USING (node_id)"


def _term_values(values_sql: str) -> str:
    return f"""
        SELECT v.*, coefficient, term_mean, if(kind = 'numeric', coalesce(v.num_value, term_mean),
            coalesce(v.cat_value = t.cat_value, false)::INT) AS term_value
        FROM ({values_sql}) v JOIN glm_terms t USING (feature)"""


def scored(records: str, *models: str) -> str:
    """Score the records with each model, adding ``model``, ``margin`` and ``p1``."""
    margins_sql = " UNION ALL ".join(
        (
            f"""SELECT 'glm' AS model, rid, {_INTERCEPT}
            + list_sum(list_sort(list(coefficient * term_value))) AS margin
            FROM ({_term_values(unpivot_features(records))}) GROUP BY rid"""
            if model == "glm"
            else f"""SELECT '{model}' AS model, rid, sum(prediction) AS margin
            FROM ({leaves_reached(records, model)}) GROUP BY rid"""
        )
        for model in models
    )
    return f"SELECT *, 1 / (1 + exp(-margin)) AS p1 FROM {records} JOIN ({margins_sql}) USING (rid)"


def _leaf_path_steps(model: str) -> str:
    return f"""
        WITH n AS MATERIALIZED ({nodes(model)})
        SELECT leaf_id, child.is_left, child.cover / s.cover AS share, s.*, bit
        FROM (SELECT node_id AS leaf_id, unnest(lineage) AS step FROM n WHERE split_feature IS NULL)
        JOIN n child ON child.node_id = step JOIN tree_splits s ON s.node_id = child.parent_id
        JOIN {FEATURES} ON feature = s.split_feature"""


def _leaf_mismatch_masks(values_sql: str, key: str, model: str) -> str:
    """For each key and leaf, compute a bitmask of features that fail a split on the leaf's path."""
    return f"""
        SELECT {key}, leaf_id, prediction, coalesce(against, 0) AS against
        FROM (
            SELECT {key}, node_id AS leaf_id, prediction
            FROM (SELECT DISTINCT {key} FROM ({values_sql})), tree_leaves WHERE model_name = '{model}'
        ) LEFT JOIN (
            SELECT {key}, leaf_id, bit_or(bit) AS against
            FROM ({values_sql}) v JOIN ({_leaf_path_steps(model)}) s ON s.split_feature = v.feature
            WHERE coalesce({_GOES_LEFT}, na_direction = 'LEFT') <> is_left GROUP BY ALL
        ) USING ({key}, leaf_id)"""


def score_grid(records: str, points: str, *models: str) -> str:
    """Compute ``margin`` and ``p1`` per ``model``, ``rid`` and ``point`` (one or more features)."""
    glm_sql = query(
        f"""SELECT 'glm' AS model, rid, point,
            {_INTERCEPT} + sum(coalesce(forced.effect, own.effect)) AS margin
        FROM (FROM own, (SELECT DISTINCT point FROM {points})) own
        LEFT JOIN forced USING (point, feature) GROUP BY rid, point""",
        own=f"""SELECT rid, feature, sum(coefficient * term_value) AS effect
            FROM ({_term_values(unpivot_features(records))}) GROUP BY ALL""",
        forced=f"""SELECT point, feature, sum(coefficient * term_value) AS effect
            FROM ({_term_values(f"FROM {points}")}) GROUP BY ALL""",
    )
    gbm_sql = query(
        """SELECT 'gbm' AS model, rid, point, sum(prediction) AS margin
        FROM within_reach JOIN allowed USING (replaced, leaf_id) GROUP BY ALL""",
        masks=f"""SELECT point, bit_or(bit) AS replaced
            FROM {points} JOIN {FEATURES} USING (feature) GROUP BY point""",
        allowed=f"""FROM ({_leaf_mismatch_masks(f"FROM {points}", "point", "gbm")}) JOIN masks USING (point)
            WHERE against = 0""",
        within_reach=f"""SELECT rid, leaf_id, replaced
            FROM ({_leaf_mismatch_masks(unpivot_features(records), "rid", "gbm")}),
                (SELECT DISTINCT replaced FROM masks)
            WHERE (against | replaced) = replaced""",
    )
    margins_sql = " UNION ALL ".join(
        f"({glm_sql if model == 'glm' else gbm_sql})" for model in models
    )
    return f"SELECT *, 1 / (1 + exp(-margin)) AS p1 FROM ({margins_sql})"


def bias(model: str) -> str:
    return f"(SELECT sum(prediction * cover / root_cover) FROM ({nodes(model)}))"


def contributions(records: str, model: str = "gbm") -> str:
    """Compute the SHAP ``contribution`` for each ``rid`` and ``feature``."""
    if model == "glm":
        contributions_sql = f"""SELECT rid, feature, sum(coefficient * (term_value - term_mean)) AS value
            FROM ({_term_values(unpivot_features(records))}) GROUP BY ALL"""
    else:
        contributions_sql = query(
            """SELECT rid, feature, sum(prediction * value) AS value
            FROM standing JOIN per_leaf USING (leaf_id, against) GROUP BY ALL""",
            standing=_leaf_mismatch_masks(unpivot_features(records), "rid", model),
            players=f"""
                SELECT leaf_id, split_feature AS feature, bit, product(share) AS share,
                    1 << (row_number() OVER (PARTITION BY leaf_id) - 1) AS seat,
                    (count(*) OVER (PARTITION BY leaf_id))::INT AS d
                FROM ({_leaf_path_steps(model)}) GROUP BY leaf_id, split_feature, bit""",
            games="""
                SELECT leaf_id, against, subset, bit_count(subset)::INT AS size,
                    product(if((subset & seat) > 0, ((against & bit) = 0)::INT, share)) AS worth
                FROM (SELECT *, unnest(range(1 << d)) AS subset FROM players)
                JOIN (SELECT DISTINCT leaf_id, against FROM standing) USING (leaf_id)
                GROUP BY ALL""",
            per_leaf="""
                SELECT leaf_id, against, feature, sum(worth / factorial(d) * CASE
                    WHEN (subset & seat) > 0 THEN factorial(size - 1) * factorial(d - size)
                    ELSE -factorial(size) * factorial(d - size - 1) END) AS value
                FROM games JOIN players USING (leaf_id) GROUP BY ALL""",
        )
    return f"""SELECT rid, feature, coalesce(value, 0) AS contribution
        FROM (SELECT rid, feature FROM {records}, {FEATURES})
        LEFT JOIN ({contributions_sql}) USING (rid, feature)"""


def rank_per_record(contributions_sql: str, rank_expr: str = "contribution") -> str:
    """Rank contributions per ``rid`` in descending order, breaking near ties by feature name."""
    return query(
        """SELECT a.rid, a.feature, a.contribution, (1 + count_if(if(
            abs(a.size - b.size) <= 1e-12, b.feature < a.feature, b.size > a.size)))::INT AS rank
        FROM sized a JOIN sized b USING (rid) GROUP BY a.rid, a.feature, a.contribution""",
        sized=f"SELECT *, {rank_expr} AS size FROM ({contributions_sql})",
    )


def quality(scored_sql: str, group_by: str = "", score: str = "margin") -> str:
    """Compute binary classification metrics, deriving AUC from the positive-class rank sum."""
    group_prefix = f"{group_by}, " if group_by else ""
    return f"""
        SELECT {group_prefix} count(*) AS n, count(*) FILTER (label = 1) AS positives,
            (sum(label * place) - positives * (positives + 1) / 2)
                / nullif(positives * (n - positives), 0) AS auc,
            2 * auc - 1 AS gini, avg({LOG_LOSS}) AS logloss, avg((p1 - label) ^ 2) AS mse,
            sqrt(mse) AS rmse, avg(p1) AS mean_p1
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_prefix} true ORDER BY {score})
                + (count(*) OVER (PARTITION BY {group_prefix} {score}) - 1) / 2 AS place
            FROM ({scored_sql})
        ) {f"GROUP BY {group_by}" if group_by else ""}"""


def cuts(scored_sql: str) -> str:
    """Compute confusion counts per ``model`` and distinct margin; ``is_best`` flags the top F1."""
    return f"""
        SELECT *,
            row_number() OVER (PARTITION BY model ORDER BY f1 DESC, margin DESC) = 1 AS is_best
        FROM (
            SELECT model, margin, row_number() OVER higher AS cut_no, p1 AS threshold,
                (sum(sum(label)) OVER higher)::BIGINT AS tp,
                (sum(sum(1 - label)) OVER higher)::BIGINT AS fp,
                (sum(sum(1 - label)) OVER (PARTITION BY model))::BIGINT - fp AS tn,
                (sum(sum(label)) OVER (PARTITION BY model))::BIGINT - tp AS fn, {CLASSIFICATION_METRICS}
            FROM ({scored_sql}) GROUP BY model, margin, p1
            WINDOW higher AS (PARTITION BY model ORDER BY margin DESC)
        )"""
