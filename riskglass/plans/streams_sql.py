"""DuckDB reference SQL for the streaming queries' final results, computed over the full tables."""

from riskglass.plans import fragments_sql as sql

_TIMESTAMPED_REQUESTS = sql.with_row_id(
    f"{sql.REQUESTS} WHERE requested_at IS NOT NULL"
)

STREAM_SCORE_REQUESTS = sql.query(
    f"""SELECT request_id, id, p1, if(p1 >= 0.5, 'decline', 'approve') AS decision,
        (count(*) FILTER (num_value IS NULL AND cat_value IS NULL))::INT AS n_missing,
        epoch_us(received_at) - epoch_us(requested_at) > 3600000000 AS is_late
    FROM ({sql.scored("requests", "gbm")}) JOIN ({sql.unpivot_features("requests")}) USING (rid)
    GROUP BY ALL""",
    requests=sql.with_row_id(sql.REQUESTS),
)

STREAM_REASON_CODES = sql.query(
    f"""SELECT request_id, rank, feature, reason_text, contribution, p1
    FROM declined JOIN ({sql.rank_per_record(sql.contributions("declined"))}) USING (rid)
    JOIN feature_specs USING (feature) WHERE rank <= 3 AND contribution > 1e-12""",
    requests=sql.with_row_id(sql.REQUESTS),
    declined=f"FROM ({sql.scored('requests', 'gbm')}) WHERE p1 >= 0.5",
)

STREAM_LATEST_SCORES = sql.query(
    f"""SELECT id, count(*) OVER (PARTITION BY id) AS requests, request_id AS last_request_id,
        p1 AS last_p1, lead(p1) OVER latest AS previous_p1, max(p1) OVER (PARTITION BY id) AS max_p1
    FROM ({sql.scored("timed", "gbm")}) WHERE id IS NOT NULL
    WINDOW latest AS (PARTITION BY id ORDER BY requested_at DESC, request_id DESC)
    QUALIFY row_number() OVER latest = 1""",
    timed=_TIMESTAMPED_REQUESTS,
)

STREAM_DAILY_SEGMENTS = sql.query(
    f"""SELECT requested_at::DATE AS request_day, node_id AS leaf_id, count(*) AS n,
        count(*) FILTER (p1 >= 0.5) AS declined, avg(p1) AS mean_p1,
        sqrt(avg((p1 - prediction) ^ 2)) AS rmse
    FROM ({sql.scored("timed", "gbm")})
    JOIN ({sql.leaves_reached("timed", "surrogate")}) USING (rid)
    GROUP BY ALL""",
    timed=_TIMESTAMPED_REQUESTS,
)

STREAM_OUTCOME_METRICS = sql.query(
    f"""SELECT strftime(requested_at, '%Y-%m') AS month, count(*) AS n,
        count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (p1 >= 0.5 AND label = 1) tp, count(*) FILTER (p1 >= 0.5 AND label = 0) fp,
        avg((p1 - label) ^ 2) AS mse, avg({sql.LOG_LOSS}) AS logloss
    FROM ({sql.scored("settled", "gbm")}) WHERE requested_at IS NOT NULL GROUP BY ALL""",
    settled=sql.with_row_id(sql.LABELLED_REQUESTS),
)

STREAM_PARTIAL_DEPENDENCE = sql.query(
    f"""SELECT strftime(requested_at, '%Y-%m') AS month, point::INT AS pay_0, count(*) AS n,
        avg(p1) AS mean_response, stddev_samp(p1) AS stddev_response
    FROM ({sql.score_grid("timed", "points", "gbm")}) JOIN timed USING (rid) GROUP BY month, point""",
    timed=_TIMESTAMPED_REQUESTS,
    points="""SELECT point, 'pay_0' AS feature, NULL::DOUBLE AS num_value, point::VARCHAR cat_value
        FROM range(-2, 9) AS statuses(point)""",
)
