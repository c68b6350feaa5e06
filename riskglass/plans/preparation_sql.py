"""DuckDB reference SQL for the data preparation queries."""

from riskglass.plans import fragments_sql as sql
from riskglass.sources.book import TARGET

LOAD_CREDIT_FILES = f"SELECT * EXCLUDE (file_name) FROM ({sql.CSV_RECORDS})"

READ_CSV = sql.query(
    f"""SELECT file_name, column_no::INT AS column_no, column_name, CASE
        WHEN count(field) = 0 THEN 'string'
        WHEN bool_and(is_integer) AND count(TRY_CAST(field AS INT)) = count(field) THEN 'int'
        WHEN bool_and(is_integer) AND count(TRY_CAST(field AS BIGINT)) = count(field) THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '{sql.DECIMAL_PATTERN}')) THEN 'double'
        ELSE 'string' END AS inferred_type,
        count(fields) AS n_rows, count(fields) - count(field) AS n_null
    FROM cells GROUP BY file_name, column_no, column_name""",
    headings="""SELECT file_name, unnest(names) AS column_name,
            generate_subscripts(names, 1) AS column_no
        FROM (SELECT *, split(lower(line_text), ',') AS names FROM credit_csv WHERE line_no = 1)""",
    cells=f"""SELECT *, fields[column_no] AS field,
        regexp_full_match(field, '{sql.INTEGER_PATTERN}') AS is_integer
        FROM headings LEFT JOIN ({sql.CSV_FIELDS}) USING (file_name)""",
)

ENCODE_CATEGORICALS = """
    SELECT id, {}, {} AS label FROM credit_test, (SELECT {} FROM credit_train)""".format(
    ", ".join(
        (
            f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS {name}"
            if name in sql.NUMERIC_FEATURES
            else f"""coalesce(list_position({name}_levels, {name}) - 1, len({name}_levels), 0)::INT
            AS {name}"""
        )
        for name in sql.PREDICTORS_BY_NAME
    ),
    sql.LABEL,
    ", ".join(
        f"list_sort(list_distinct(list({name}))) AS {name}_levels"
        for name in sql.CATEGORICAL_FEATURES
    ),
)

SELECT_FEATURES = f"SELECT * EXCLUDE (id, {TARGET}) FROM credit_train"

REPLACE_COLUMN = f"""
    SELECT * EXCLUDE ({TARGET}) REPLACE (if(pay_0 > 0, 0, pay_0) AS pay_0), pay_0 AS own_pay_0
    FROM credit_test"""

SELECT_RECORDS = """
    SELECT * FROM (
        SELECT *, (SELECT count(*) FROM explain_tickets t WHERE t.id = a.id) AS tickets,
            id = min(id) OVER () AS is_first
        FROM credit_test a
    ) WHERE tickets > 0 OR is_first"""

SPLIT_FRAME = f"SELECT * EXCLUDE (label) FROM ({sql.TRAIN})"

SPLIT_COUNTS = f"""
    SELECT split_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(label) AS n_labelled,
        count(*) FILTER (label = 1) AS positives, avg(label) AS default_rate
    FROM ({sql.TRAIN} UNION ALL {sql.TEST}) GROUP BY split_name"""

ATTACH_SCORES = f"SELECT * FROM credit_test LEFT JOIN ({sql.BUREAU}) USING (id)"

APPEND_ROWS = f"""
    SELECT source, request_id, id, {sql.PREDICTOR_LIST}, {TARGET} FROM (
        SELECT 'credit_train' AS source, * FROM credit_train
        UNION ALL BY NAME SELECT 'credit_test' AS source, * FROM credit_test
        UNION ALL BY NAME SELECT 'score_requests' AS source, * FROM score_requests
    )"""
