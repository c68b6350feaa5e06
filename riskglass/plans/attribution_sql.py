"""DuckDB reference SQL for the importance, contribution and reason code queries."""

from riskglass.plans import fragments_sql as sql

_TEST = sql.with_row_id(sql.TEST)
_IS_REASON = "rank <= 3 AND contribution > 1e-12"
_CONTRIBUTION_COLUMNS = ", ".join(
    f"sum(contribution) FILTER (feature = '{name}') AS contrib_{name}"
    for name in sql.PREDICTORS_BY_NAME
)

VARIABLE_IMPORTANCE = """
    SELECT *, importance / nullif(max(importance) OVER model, 0) AS scaled,
        importance / nullif(sum(importance) OVER model, 0) AS share,
        (row_number() OVER (model ORDER BY importance DESC, feature))::INT AS rank
    FROM (
        SELECT model_name, feature, count(*) FILTER (split_feature = feature) AS n_splits,
            sum(if(split_feature = feature, gain, 0)) AS importance
        FROM tree_splits, feature_specs GROUP BY ALL
    ) WINDOW model AS (PARTITION BY model_name)"""

SHAPLEY_CONTRIBUTIONS = sql.query(
    f"""SELECT id,
        {_CONTRIBUTION_COLUMNS},
        bias, p1, 1 / (1 + exp(-bias - sum(contribution))) AS rebuilt_p1
    FROM ({sql.scored("test", "gbm")}) JOIN ({sql.contributions("test")}) USING (rid),
        (SELECT {sql.bias("gbm")} AS bias)
    GROUP BY id, bias, p1""",
    test=_TEST,
)

ROW_SUM = sql.query(
    f"""SELECT id, {sql.bias("gbm")} AS bias, sum(greatest(contribution, 0)) AS raising,
        sum(least(contribution, 0)) AS lowering, margin
    FROM ({sql.scored("test", "gbm")}) JOIN ({sql.contributions("test")}) USING (rid)
    GROUP BY id, margin""",
    test=_TEST,
)

ADDITIVITY_AUDIT = sql.query(
    " UNION ALL ".join(
        f"""SELECT '{model}' AS model, count(*) AS n, {sql.bias(model)} AS bias, avg(p1) AS mean_p1,
            avg(rebuilt) AS mean_rebuilt, avg(effect) AS mean_total_effect,
            max(abs(rebuilt - p1)) max_abs_diff, count(*) FILTER (abs(rebuilt - p1) > 1e-9) failures
        FROM ({sql.scored("test", model)}) JOIN (
            SELECT rid, 1 / (1 + exp(-{sql.bias(model)} - sum(contribution))) AS rebuilt,
                sum(abs(contribution)) AS effect
            FROM ({sql.contributions("test", model)}) GROUP BY rid
        ) USING (rid)"""
        for model in ("gbm", "gbm_long")
    ),
    test=_TEST,
)

SHAPLEY_IMPORTANCE = sql.query(
    f"""SELECT feature, avg(abs(contribution)) AS mean_abs, avg(contribution) AS mean_contribution,
        avg((contribution > 1e-12)::INT) AS positive_share,
        (row_number() OVER (ORDER BY mean_abs DESC, feature))::INT AS shapley_rank,
        rank AS gain_rank
    FROM ({VARIABLE_IMPORTANCE}) LEFT JOIN ({sql.contributions("test")}) USING (feature)
    WHERE model_name = 'gbm' GROUP BY feature, rank""",
    test=_TEST,
)

SHAPLEY_DEPENDENCE = sql.query(
    f"""SELECT feature, grid_pos, num_value, cat_value, count(*) AS n,
        avg(contribution) AS mean_contribution, min(contribution) AS min_contribution,
        max(contribution) AS max_contribution
    FROM belonging JOIN ({sql.contributions("test")}) USING (rid, feature)
    LEFT JOIN points USING (feature, grid_pos) GROUP BY ALL""",
    test=_TEST,
    points=sql.grid("test"),
    belonging=f"""SELECT rid, v.feature, coalesce(max(grid_pos), -1) AS grid_pos
        FROM ({sql.unpivot_features("test")}) v LEFT JOIN points g
        ON g.feature = v.feature AND g.cat_value IS NOT DISTINCT FROM v.cat_value
            AND (g.num_value IS NULL) = (v.num_value IS NULL)
            AND coalesce(g.num_value, 0) <= coalesce(v.num_value, 0)
        GROUP BY ALL""",
)

REASON_CODES = sql.query(
    f"""SELECT id, rank, feature, num_value, cat_value, contribution
    FROM ({sql.rank_per_record(sql.contributions("test"))}) JOIN ({sql.unpivot_features("test")}) USING (rid, feature)
    JOIN test USING (rid) WHERE {_IS_REASON}""",
    test=_TEST,
)

GLM_REASON_CODES = sql.query(
    f"""SELECT id, rank, feature, contribution
    FROM ({sql.rank_per_record(sql.contributions("test", "glm"))}) JOIN test USING (rid)
    WHERE {_IS_REASON}""",
    test=_TEST,
)

TURN_DOWN_NOTICES = sql.query(
    """SELECT id, p1, threshold, count(rank)::INT AS n_reasons,
        coalesce(string_agg(reason_text, '; ' ORDER BY rank), '') AS notice
    FROM declined LEFT JOIN reasons USING (rid) GROUP BY ALL""",
    held_out=sql.with_row_id(sql.VALIDATION),
    test=_TEST,
    declined=f"""SELECT a.*, threshold FROM ({sql.scored("test", "gbm")}) a
        JOIN ({sql.cuts(sql.scored("held_out", "gbm"))}) c ON is_best AND a.margin >= c.margin""",
    reasons=f"""FROM ({sql.rank_per_record(sql.contributions("declined"))})
        JOIN feature_specs USING (feature) WHERE {_IS_REASON}""",
)

REASON_MIX_BY_BRANCH = sql.query(
    f"""SELECT branch, feature AS top_reason, count(*) AS n, count(DISTINCT id) AS accounts,
        count(*) / sum(count(*)) OVER (PARTITION BY branch) AS share,
        avg(contribution) AS mean_contribution
    FROM declined JOIN ({sql.rank_per_record(sql.contributions("declined"))}) USING (rid)
    WHERE rank = 1 GROUP BY branch, feature""",
    requests=sql.with_row_id(sql.REQUESTS),
    declined=f"FROM ({sql.scored('requests', 'gbm')}) WHERE p1 >= 0.5",
)

RISKIEST_PER_BRANCH = sql.query(
    f"""SELECT branch, top.rank, id, p1,
        a.feature AS top_reason, a.contribution AS reason_contribution,
        b.feature AS top_relief, b.contribution AS relief_contribution
    FROM top JOIN ({sql.rank_per_record("FROM parts")}) a USING (rid)
    JOIN ({sql.rank_per_record("FROM parts", "-contribution")}) b USING (rid)
    WHERE a.rank = 1 AND b.rank = 1""",
    test=_TEST,
    top=f"""SELECT *, (row_number() OVER (PARTITION BY branch ORDER BY margin DESC, id))::INT rank
        FROM ({sql.scored("test", "gbm")}) QUALIFY rank <= 10""",
    parts=sql.contributions("top"),
)

REASON_AGREEMENT = sql.query(
    """SELECT a[1] AS gbm_reason, b[1] AS glm_reason, count(*) AS n,
        count(*) / sum(count(*)) OVER () AS share, avg(len(list_intersect(a, b))) AS mean_overlap
    FROM leaders GROUP BY gbm_reason, glm_reason""",
    test=_TEST,
    declined=f"""FROM test
        ANTI JOIN (FROM ({sql.scored("test", "gbm", "glm")}) WHERE p1 < 0.5) USING (rid)""",
    leaders=f"""SELECT list(x.feature ORDER BY rank) AS a, list(y.feature ORDER BY rank) AS b
        FROM ({sql.rank_per_record(sql.contributions("declined"))}) x
        JOIN ({sql.rank_per_record(sql.contributions("declined", "glm"))}) y USING (rid, rank)
        WHERE rank <= 3 GROUP BY rid""",
)

SCORE_CHANGE_REASONS = sql.query(
    f"""SELECT request_id, id, previous_request_id, margin_change,
        if(abs(contribution) > 1e-9, feature, NULL) AS main_feature,
        if(abs(contribution) > 1e-9, contribution, NULL) AS main_change
    FROM moves JOIN ({sql.rank_per_record("FROM changes", "abs(contribution)")}) USING (rid)
    WHERE rank = 1""",
    requests=sql.with_row_id(
        f"{sql.REQUESTS} WHERE id IS NOT NULL AND requested_at IS NOT NULL"
    ),
    parts=sql.contributions("requests"),
    moves=f"""SELECT rid, request_id, id, lag(rid) OVER history AS previous_rid,
            lag(request_id) OVER history AS previous_request_id,
            margin - lag(margin) OVER history AS margin_change
        FROM ({sql.scored("requests", "gbm")})
        WINDOW history AS (PARTITION BY id ORDER BY requested_at, request_id)""",
    changes="""SELECT a.rid, a.feature, a.contribution - b.contribution AS contribution
        FROM moves JOIN parts a USING (rid)
        JOIN parts b ON b.rid = previous_rid AND b.feature = a.feature""",
)

CONTRIBUTIONS_BACKFILL = sql.query(
    f"""SELECT strftime(received_at, '%Y-%m') AS month, feature, count(*) AS n,
        avg(contribution) AS mean_contribution, avg(abs(contribution)) AS mean_abs,
        max(contribution) AS max_contribution
    FROM requests JOIN ({sql.contributions("requests")}) USING (rid) GROUP BY ALL""",
    requests=sql.with_row_id(sql.REQUESTS),
)
