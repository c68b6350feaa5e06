"""DuckDB reference SQL for the profiling queries."""

from riskglass.plans import fragments_sql as sql
from riskglass.sources.book import ACCOUNT_COLUMN_TYPES, PAYMENT_STATUSES

SELECT_BY_TYPE = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, {column_no} AS column_no, '{data_type}' AS data_type, count(x) AS n,
        count(*) - count(x) AS n_missing, min(x) AS min_value, max(x) AS max_value,
        avg(x) AS mean_value, stddev_samp(x) AS stddev_value
    FROM (SELECT if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS x FROM credit_train)"""
    for column_no, (name, data_type) in enumerate(ACCOUNT_COLUMN_TYPES.items(), start=1)
    if name in sql.NUMERIC_FEATURES
)

VALIDATE_RECORDS = sql.query(
    f"""SELECT source, feature, count(rid) AS n, count(*) FILTER (missing) AS n_missing,
        count(*) FILTER (outside) AS n_outside,
        if(categorical, count(DISTINCT cat_value) FILTER (outside), NULL) AS n_new_levels
    FROM (FROM {sql.FEATURES}, (VALUES ('credit_test'), ('score_requests')) AS sources(source))
    LEFT JOIN judged USING (source, feature) GROUP BY source, feature, categorical""",
    train=sql.with_row_id(sql.TRAIN),
    checked=sql.with_row_id(
        f"""SELECT 'credit_test' AS source, * FROM credit_test
        UNION ALL BY NAME SELECT 'score_requests' AS source, * FROM ({sql.REQUESTS})"""
    ),
    covered=f"""SELECT feature, min(num_value) AS low, max(num_value) AS high,
        list(DISTINCT cat_value) AS levels FROM ({sql.unpivot_features("train")}) GROUP BY feature""",
    judged=f"""SELECT source, rid, feature, cat_value,
        num_value IS NULL AND cat_value IS NULL AS missing, NOT missing AND NOT coalesce(
            num_value BETWEEN low AND high, list_contains(levels, cat_value), false) AS outside
        FROM ({sql.unpivot_features("checked")}) JOIN checked USING (rid) LEFT JOIN covered USING (feature)""",
)

LEVEL_GRID = sql.query(
    f"""SELECT g.feature, grid_pos, g.cat_value, count(*) AS n
    FROM ({sql.grid("test", sql.CATEGORICAL_FEATURES)}) g JOIN ({sql.unpivot_features("test")}) v
    ON g.feature = v.feature AND g.cat_value IS NOT DISTINCT FROM v.cat_value GROUP BY ALL""",
    test=sql.with_row_id(sql.TEST),
)

QUANTILE_GRID = sql.query(
    f"""SELECT feature, decile::INT AS decile, a.num_value, b.num_value AS distinct_value
    FROM (FROM {sql.FEATURES}, range(11) AS deciles(decile) WHERE NOT categorical)
    LEFT JOIN ({sql.deciles("test")}) a USING (feature, decile)
    LEFT JOIN ({sql.deciles("test", distinct=True)}) b USING (feature, decile)""",
    test=sql.with_row_id(sql.TEST),
)

SUPPORT_HISTOGRAM = sql.query(
    f"""SELECT g.feature, grid_pos, g.num_value, g.cat_value, count(rid) AS n,
        count(rid) / nullif((SELECT count(*) FROM train), 0) AS share, avg(label) AS default_rate
    FROM points g LEFT JOIN (FROM ({sql.unpivot_features("train")}) JOIN train USING (rid)) v
    ON g.feature = v.feature AND g.cat_value IS NOT DISTINCT FROM v.cat_value
        AND (g.num_value IS NULL) = (v.num_value IS NULL)
        AND coalesce(v.num_value, 0) >= low AND coalesce(v.num_value, 0) < high
    GROUP BY g.feature, grid_pos, g.num_value, g.cat_value""",
    train=sql.with_row_id(sql.TRAIN),
    test=sql.with_row_id(sql.TEST),
    points=f"""SELECT *, if(grid_pos > 0 AND num_value IS NOT NULL, num_value, '-inf'::DOUBLE) low,
        coalesce(lead(num_value) OVER (PARTITION BY feature ORDER BY grid_pos), 'inf'::DOUBLE) high
        FROM ({sql.grid("test")})""",
)

LOW_SUPPORT_RECORDS = sql.query(
    f"""SELECT id, p1, feature AS weakest_feature, support AS weakest_support,
        (SELECT count(*) FROM train WHERE
            {" AND ".join(f"train.{s} IS NOT DISTINCT FROM a.{s}" for s in PAYMENT_STATUSES)}
        ) AS history_support
    FROM ({sql.scored("test", "gbm")}) a JOIN weakest USING (rid)""",
    train=sql.with_row_id(sql.TRAIN),
    test=sql.with_row_id(sql.TEST),
    counts=f"SELECT feature, cat_value, count(*) AS n FROM ({sql.unpivot_features('train')}) GROUP BY ALL",
    weakest=f"""SELECT rid, v.feature, coalesce(n, 0) AS support
        FROM ({sql.unpivot_features("test", sql.CATEGORICAL_FEATURES)}) v LEFT JOIN counts c
        ON c.feature = v.feature AND c.cat_value IS NOT DISTINCT FROM v.cat_value
        QUALIFY row_number() OVER (PARTITION BY rid ORDER BY support, v.feature) = 1""",
)

_ORDINAL_FEATURES = [*sql.NUMERIC_FEATURES, *PAYMENT_STATUSES]
PREDICTOR_CORRELATIONS = sql.query(
    f"""SELECT * REPLACE (coalesce(n, 0) AS n)
    FROM (FROM unnest({_ORDINAL_FEATURES}) a(feature_a), unnest({_ORDINAL_FEATURES}) b(feature_b))
    LEFT JOIN measured USING (feature_a, feature_b) WHERE feature_a < feature_b""",
    train=sql.with_row_id(sql.TRAIN),
    placed=f"""SELECT *, rank() OVER (PARTITION BY feature ORDER BY x)
            + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS place
        FROM (SELECT *, coalesce(num_value, cat_value::DOUBLE) AS x
            FROM ({sql.unpivot_features("train", _ORDINAL_FEATURES)}))
        WHERE x IS NOT NULL""",
    measured="""SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
            nullif(corr(a.x, b.x), 'nan') AS pearson,
            nullif(corr(a.place, b.place), 'nan') AS rank_correlation
        FROM placed a JOIN placed b USING (rid) GROUP BY ALL""",
)


def _drift_bins(table: str) -> str:
    return f"""SELECT rid, feature, coalesce('=' || cat_value, if(num_value IS NULL, 'missing',
        coalesce(len(list_filter(edges, lambda edge: edge <= num_value)), 0)::VARCHAR)) AS bin
        FROM ({sql.unpivot_features(table)}) LEFT JOIN inner_deciles USING (feature)"""


PREDICTOR_DRIFT = sql.query(
    """SELECT month, feature, n, coalesce(sum(actual) FILTER (bin = 'missing'), 0) AS missing_share,
        sum((greatest(actual, 1e-4) - greatest(expected, 1e-4))
            * ln(greatest(actual, 1e-4) / greatest(expected, 1e-4))) AS psi
    FROM seen FULL JOIN (FROM months, trained) USING (month, n, feature, bin) GROUP BY ALL""",
    train=sql.with_row_id(sql.TRAIN),
    dated=sql.with_row_id(
        f"SELECT *, strftime(requested_at, '%Y-%m') AS month FROM ({sql.REQUESTS}) WHERE month > ''"
    ),
    months="SELECT month, count(*) AS n FROM dated GROUP BY month",
    inner_deciles=f"""SELECT feature, list(num_value) AS edges FROM ({sql.deciles("train")})
        WHERE decile BETWEEN 1 AND 9 GROUP BY feature""",
    trained=f"""SELECT feature, bin, count(*) / (SELECT count(*) FROM train) AS expected
        FROM ({_drift_bins("train")}) GROUP BY feature, bin""",
    seen=f"""SELECT month, n, feature, bin, count(*) / n AS actual
        FROM ({_drift_bins("dated")}) JOIN dated USING (rid) JOIN months USING (month)
        GROUP BY month, n, feature, bin""",
)
