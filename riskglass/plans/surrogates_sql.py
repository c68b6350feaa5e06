"""DuckDB reference SQL for the queries on stored trees."""

from riskglass.plans import fragments_sql as sql


def _format_number_sql(expr: str) -> str:
    return f"rtrim(rtrim(printf('%.15g', {expr})::DECIMAL(38, 22)::VARCHAR, '0'), '.')"


# Omits ``rule``, which has many equivalent forms and is validated by executing it.
SEGMENTS_WITHOUT_RULES = sql.query(
    f"""SELECT n.node_id, n.parent_id, n.depth,
        if(n.split_feature IS NULL, 'leaf', 'split') AS node_type,
        name || if(count(*) OVER (PARTITION BY parent_id, name) > 1,
            if(is_left, ' (L)', ' (R)'), '')
            AS node_label,
        CASE WHEN p.threshold IS NOT NULL
            THEN if(is_left, '< ', '>= ') || {_format_number_sql("p.threshold")} || if(takes_na, ' ,NA', ' ')
        WHEN len(levels) = 0 THEN if(takes_na, 'NA', '')
        WHEN len(levels) > 0 THEN array_to_string(levels[:4], ', ')
            || if(len(levels) > 4, ',...', '') || if(takes_na, ', NA', '') END AS edge_label,
        coalesce(reached, 0) AS n, mean_score
    FROM named n LEFT JOIN tree_splits p ON p.node_id = n.parent_id
    LEFT JOIN held ON held.node_id = n.node_id,
    LATERAL (SELECT if(is_left, p.left_levels, p.right_levels) AS levels,
        is_left = (p.na_direction = 'LEFT') AS takes_na)""",
    test=sql.with_row_id(sql.TEST),
    named=f"""SELECT *, coalesce(split_feature, 'prediction: ' || {_format_number_sql("prediction")}) AS name
        FROM ({sql.nodes("surrogate")})""",
    held=f"""SELECT node_id, count(*) AS reached, avg(p1) AS mean_score
        FROM ({sql.traverse_trees("test", "surrogate")}) JOIN ({sql.scored("test", "gbm")}) USING (rid)
        GROUP BY node_id""",
)

SURROGATE_PATHS = sql.query(
    f"""SELECT id, node_id AS leaf_id, path, default_steps, prediction, p1, p1 - prediction residual
    FROM ({sql.leaves_reached("test", "surrogate")})
    JOIN ({sql.scored("test", "gbm")}) USING (rid)""",
    test=sql.with_row_id(sql.TEST),
)

SURROGATE_FIDELITY = sql.query(
    f"""SELECT source, count(*) AS n, sqrt(avg((prediction - p1) ^ 2)) AS rmse,
        avg(abs(prediction - p1)) AS mae, max(abs(prediction - p1)) AS max_error,
        1 - rmse ^ 2 / nullif(var_pop(p1), 0) AS r2,
        avg(((prediction >= 0.5) = (p1 >= 0.5))::INT) AS agreement
    FROM ({sql.leaves_reached("everyone", "surrogate")})
    JOIN ({sql.scored("everyone", "gbm")}) USING (rid) GROUP BY source""",
    everyone=sql.with_row_id(
        f"""SELECT 'credit_train' AS source, * FROM credit_train
        UNION ALL BY NAME SELECT 'credit_test' AS source, * FROM credit_test
        UNION ALL BY NAME SELECT 'score_requests' AS source, * FROM ({sql.REQUESTS})"""
    ),
)

NODE_TRAFFIC = sql.query(
    """SELECT node_id, tree_no, depth, n,
        (SELECT coalesce(sum(by_default), 0) FROM arrivals c WHERE c.parent_id = a.node_id)::BIGINT
            AS n_default,
        n / nullif((SELECT count(*) FROM requests), 0) AS share, cover_share
    FROM arrivals a""",
    requests=sql.with_row_id(sql.REQUESTS),
    arrivals=f"""SELECT node_id, parent_id, tree_no, depth, cover / root_cover AS cover_share,
            count(rid) AS n, count(*) FILTER (by_default) AS by_default
        FROM ({sql.nodes("gbm")}) LEFT JOIN ({sql.traverse_trees("requests", "gbm")}) USING (node_id)
        GROUP BY ALL""",
)
