"""DuckDB reference SQL for the response curve and what-if queries."""

from riskglass.plans import fragments_sql as sql
from riskglass.sources.book import PAYMENT_STATUSES

_TEST = sql.with_row_id(sql.TEST)
_TWO_FEATURE_GRID = sql.grid("test", ["pay_0", "limit_bal"])
_GBM_GLM_SWEEP = (
    f"({sql.score_grid('test', 'points', 'gbm', 'glm')}) JOIN points USING (point)"
)
_GBM_SWEEP = f"({sql.score_grid('test', 'points', 'gbm')}) JOIN points USING (point)"
_RESPONSE_AGGREGATES = (
    "avg(p1) AS mean_response, stddev_samp(p1) AS stddev_response, count(*) AS n"
)

ICE_FRAME = sql.query(
    f"""SELECT id, grid_pos, a.* EXCLUDE (id, pay_0), cat_value::INT AS pay_0
    FROM credit_test a, ({sql.grid("test", ["pay_0"])})""",
    test=_TEST,
)

ICE_FRAME_NUMERIC = sql.query(
    f"""SELECT id, decile, a.* EXCLUDE (id, limit_bal), num_value AS limit_bal
    FROM credit_test a, ({sql.deciles("test", ["limit_bal"], distinct=True)})
    WHERE num_value IS NOT NULL""",
    test=_TEST,
)

PARTIAL_DEPENDENCE = sql.query(
    f"""SELECT model, feature, grid_pos, num_value, cat_value, {_RESPONSE_AGGREGATES}
    FROM {_GBM_GLM_SWEEP} GROUP BY ALL""",
    test=_TEST,
    points=sql.grid("test"),
)

PARTIAL_DEPENDENCE_TWO_WAY = sql.query(
    """SELECT *, mean_margin - avg(mean_margin) OVER (PARTITION BY pay_0_pos)
        - avg(mean_margin) OVER (PARTITION BY limit_pos) + avg(mean_margin) OVER () AS interaction
    FROM surface""",
    test=_TEST,
    axes=_TWO_FEATURE_GRID,
    pairs="""SELECT row_number() OVER () AS rid, a.grid_pos AS pay_0_pos, b.grid_pos AS limit_pos,
            a.cat_value::INT AS pay_0, b.num_value AS limit_bal
        FROM axes a, axes b WHERE a.feature = 'pay_0' AND b.feature = 'limit_bal'""",
    points=f"SELECT * RENAME (rid AS point) FROM ({sql.unpivot_features('pairs', ['pay_0', 'limit_bal'])})",
    surface=f"""SELECT pairs.* EXCLUDE (rid), avg(p1) AS mean_response, avg(margin) AS mean_margin
        FROM ({sql.score_grid("test", "points", "gbm")}) JOIN pairs ON pairs.rid = point GROUP BY ALL""",
)

ACCUMULATED_LOCAL_EFFECTS = sql.query(
    """SELECT * REPLACE (effect - coalesce(sum(n * (effect - local_effect / 2)) OVER curve
        / nullif(sum(n) OVER curve, 0), 0) AS effect)
    FROM summed WINDOW curve AS (PARTITION BY model, feature)""",
    test=_TEST,
    points=sql.grid("test", sql.NUMERIC_FEATURES),
    moves=f"""SELECT *, lag(num_value) OVER curve AS low, p1 - lag(p1) OVER curve AS change,
            lead(grid_pos) OVER curve IS NULL AS is_last
        FROM {_GBM_GLM_SWEEP} WINDOW curve AS (PARTITION BY model, rid, feature ORDER BY grid_pos)""",
    summed=f"""SELECT model, feature, grid_pos, num_value, count(own_change) AS n,
            avg(own_change) AS local_effect, coalesce(sum(avg(own_change))
                OVER (PARTITION BY model, feature ORDER BY grid_pos), 0) AS effect
        FROM (
            SELECT m.*, if(v.num_value >= low AND (v.num_value < m.num_value OR is_last),
                change, NULL) AS own_change
            FROM moves m JOIN ({sql.unpivot_features("test")}) v USING (rid, feature)
        ) GROUP BY model, feature, grid_pos, num_value""",
)

PAY_0_CURVE_REPORT = sql.query(
    f"""SELECT *, (SELECT count(*) FROM credit_train t WHERE t.pay_0 IS NOT DISTINCT FROM c.pay_0)
        AS train_rows
    FROM (
        SELECT model, grid_pos, cat_value::INT AS pay_0, {_RESPONSE_AGGREGATES}, arg_min(p1, id) ice_response
        FROM {_GBM_GLM_SWEEP} JOIN (SELECT rid, id FROM test) USING (rid) GROUP BY ALL
    ) c""",
    test=_TEST,
    points=sql.grid("test", ["pay_0"]),
)

ICE_CURVES = sql.query(
    f"""SELECT model, id, feature, grid_pos, num_value, cat_value, p1 AS response
    FROM {_GBM_GLM_SWEEP} JOIN test USING (rid)""",
    test=_TEST,
    points=_TWO_FEATURE_GRID,
)

ICE_ON_REQUEST = sql.query(
    f"""SELECT ticket_id, grid_pos, id, feature, num_value, cat_value, s.p1 response, own.p1 own_p1
    FROM (SELECT ticket_id, id, lower(trim(feature, ' ')) AS feature FROM explain_tickets)
    JOIN ({sql.scored("asked", "gbm")}) own USING (id) JOIN points USING (feature)
    JOIN ({sql.score_grid("asked", "points", "gbm")}) s USING (rid, point)""",
    test=_TEST,
    asked="FROM test SEMI JOIN explain_tickets USING (id)",
    points=sql.grid("test"),
)

ICE_BANDS = sql.query(
    f"""SELECT feature, grid_pos, num_value, avg(rise) AS mean_rise, quantile_cont(rise, 0.1) p10,
        quantile_cont(rise, 0.5) AS p50, quantile_cont(rise, 0.9) AS p90
    FROM (
        SELECT *, p1 - first(p1) OVER (PARTITION BY rid, feature ORDER BY grid_pos) AS rise
        FROM {_GBM_SWEEP}
    ) GROUP BY ALL""",
    test=_TEST,
    points=sql.grid("test", sql.NUMERIC_FEATURES),
)

PDP_ICE_DIVERGENCE = sql.query(
    f"""SELECT id, feature, avg(gap) AS mean_gap, stddev_pop(gap) AS divergence,
        greatest(max(gap) - avg(gap), avg(gap) - min(gap)) AS max_departure
    FROM (SELECT *, p1 - avg(p1) OVER (PARTITION BY point) AS gap FROM {_GBM_SWEEP})
    JOIN test USING (rid) GROUP BY ALL""",
    test=_TEST,
    points=_TWO_FEATURE_GRID,
)

MONOTONICITY_CHECK = sql.query(
    """SELECT model, feature, grid_pos, from_value, to_value, count(*) AS n,
        count(*) FILTER (change * expected_sign < -1e-12) AS reversals,
        max(if(change * expected_sign < -1e-12, abs(change), 0)) AS worst_reversal,
        avg(change) AS mean_change, avg(change * expected_sign) < -1e-12 AS pdp_reversed
    FROM moves WHERE from_value IS NOT NULL GROUP BY ALL""",
    test=_TEST,
    points=f"""SELECT g.*, expected_sign,
            coalesce(num_value, TRY_CAST(cat_value AS DOUBLE)) AS to_value
        FROM ({sql.grid("test")}) g JOIN feature_specs USING (feature)
        WHERE expected_sign <> 0 AND to_value IS NOT NULL""",
    moves=f"""SELECT *, lag(to_value) OVER curve AS from_value, p1 - lag(p1) OVER curve AS change
        FROM {_GBM_GLM_SWEEP} WINDOW curve AS (PARTITION BY model, rid, feature ORDER BY grid_pos)""",
)

EXTREME_VALUE_SENSITIVITY = sql.query(
    f"""SELECT model, feature, probe, num_value AS probe_value, avg(p1) AS mean_p1,
        max(abs(p1 - own_p1)) AS max_change,
        count(*) FILTER (own_p1 < 0.5 AND p1 >= 0.5) AS newly_declined,
        count(*) FILTER (own_p1 >= 0.5 AND p1 < 0.5) AS newly_approved
    FROM {_GBM_GLM_SWEEP}
    JOIN (SELECT model, rid, p1 own_p1 FROM ({sql.scored("test", "gbm", "glm")})) USING (model, rid)
    GROUP BY ALL""",
    test=_TEST,
    train=sql.with_row_id(sql.TRAIN),
    points=f"""SELECT row_number() OVER () AS point, feature, probe, NULL::VARCHAR AS cat_value,
            CASE probe WHEN 'low' THEN min(num_value) WHEN 'high' THEN max(num_value) END num_value
        FROM (FROM {sql.FEATURES}, unnest(['missing', 'low', 'high']) AS probes(probe))
        LEFT JOIN ({sql.unpivot_features("train")}) USING (feature)
        WHERE probe = 'missing' OR NOT categorical GROUP BY feature, probe""",
)

STRESS_SCENARIOS = sql.query(
    f"""SELECT scenario, branch, count(*) n, avg(p1) mean_p1, count(*) FILTER (p1 >= 0.5) declined,
        sum(if(isfinite(bill_amt1) AND bill_amt1 > 0, p1 * bill_amt1, 0)) AS balance_at_risk
    FROM ({sql.scored("stressed", "gbm")}) GROUP BY ALL""",
    stressed=sql.with_row_id(
        """SELECT * REPLACE (
            if(scenario IN ('slip', 'both') AND pay_0 < 8, pay_0 + 1, pay_0) AS pay_0,
            if(scenario IN ('cut', 'both'), limit_bal / 2, limit_bal) AS limit_bal)
        FROM credit_test, unnest(['base', 'slip', 'cut', 'both']) AS scenarios(scenario)"""
    ),
)


def _counterfactual_step_sql(previous_cte: str) -> str:
    replacements = ", ".join(
        f"if(status = '{name}', 0, {name}) AS {name}" for name in PAYMENT_STATUSES
    )
    is_late = " OR ".join(
        f"status = '{name}' AND {name} > 0" for name in PAYMENT_STATUSES
    )
    return sql.query(
        f"""SELECT id, {sql.PREDICTOR_LIST}, start_p1, list_append(steps, status) AS steps, p1
        FROM ({sql.scored("tried", "gbm")})
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY margin, status) = 1""",
        tried=sql.with_row_id(f"""SELECT * EXCLUDE (p1) REPLACE ({replacements})
            FROM {previous_cte}, unnest({list(PAYMENT_STATUSES)}) AS statuses(status)
            WHERE p1 >= 0.5 AND ({is_late})"""),
    )


COUNTERFACTUAL_STEPS = sql.query(
    f"""SELECT id, start_p1, len(steps)::INT AS rounds,
        coalesce(array_to_string(steps, ','), '') AS cleared, p1 AS final_p1, p1 < 0.5 AS approved
    FROM ({" UNION ALL ".join(f"FROM after_{n}" for n in range(len(PAYMENT_STATUSES) + 1))})
    QUALIFY len(steps) = max(len(steps)) OVER (PARTITION BY id)""",
    test=_TEST,
    after_0=f"""SELECT id, {sql.PREDICTOR_LIST}, p1 AS start_p1, []::VARCHAR[] AS steps, p1
        FROM ({sql.scored("test", "gbm")}) WHERE p1 >= 0.5""",
    **{
        f"after_{n + 1}": _counterfactual_step_sql(f"after_{n}")
        for n in range(len(PAYMENT_STATUSES))
    },
)
