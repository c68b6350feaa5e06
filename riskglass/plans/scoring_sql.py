"""DuckDB reference SQL for the scoring queries."""

from riskglass.plans import fragments_sql as sql

_PREDICTION_COLUMNS = "(p1 >= 0.5)::INT AS predict, 1 - p1 AS p0, p1"

SCORE_GBM = sql.query(
    f"SELECT id, margin, {_PREDICTION_COLUMNS} FROM ({sql.scored('test', 'gbm')})",
    test=sql.with_row_id(sql.TEST),
)

SCORE_GLM = sql.query(
    f"SELECT id, margin, {_PREDICTION_COLUMNS} FROM ({sql.scored('test', 'glm')})",
    test=sql.with_row_id(sql.TEST),
)

SIGMOID = sql.query(
    f"SELECT model, request_id, margin, p1 FROM ({sql.scored('requests', 'gbm', 'glm')})",
    requests=sql.with_row_id(sql.REQUESTS),
)

PREVIEW = sql.query(
    f"""SELECT (row_number() OVER (ORDER BY id))::INT AS row_no, id, a.p1 AS gbm_p1, b.p1 AS glm_p1
    FROM ({sql.scored("head", "gbm")}) a JOIN ({sql.scored("head", "glm")}) b USING (id)""",
    head=sql.with_row_id(f"{sql.TEST} ORDER BY id LIMIT 6"),
)

PUBLISH_SCORES = sql.query(
    f"""SELECT model, request_id, id, received_at::DATE AS received_day, {_PREDICTION_COLUMNS}
    FROM ({sql.scored("requests", "gbm", "glm")})""",
    requests=sql.with_row_id(sql.REQUESTS),
)

SCORES_UPSERT = sql.query(
    f"""SELECT id, source, request_id, requested_at::DATE AS request_day, p1,
        id IN (SELECT id FROM credit_test) AS in_register
    FROM ({sql.scored("winners", "gbm")})""",
    winners=sql.with_row_id(
        """FROM (
            SELECT 'register' AS source, * FROM credit_test
            UNION ALL BY NAME SELECT 'request' AS source, * FROM score_requests
            WHERE id IS NOT NULL AND requested_at IS NOT NULL
        ) QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY requested_at DESC NULLS LAST, request_id DESC) = 1"""
    ),
)
