"""A small credit dataset of edge cases. All data, including malformed lines, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskglass.models.nodes import Leaf, Node, SplitCondition, Split, walk
from riskglass.models.trees import renumber_nodes, condition_to_fields
from riskglass.sources.book import (
    ACCOUNT_COLUMN_TYPES,
    PAYMENT_STATUSES,
    PREDICTORS,
    TARGET,
)

CSV_HEADER = ",".join(ACCOUNT_COLUMN_TYPES).upper()
BRANCHES = [
    *["Online"] * 6,
    *("online", " Online", "", "NA", 'O\'Hara, "Old"', "back\\slash ${x}"),
    *("Café", "Café", "Ｏnline", "Kiosk \U0001f3e6"),
]
AMOUNTS = [-250.5, -0.0, 0.0, 0.0, 1e-3, 100.0, 100.0, 2500.25, 80000.0, 99999999.99]
PREDICTOR_VALUES = {
    "limit_bal": [0.0, 1e4, 2e4, 2e4, 5e4, 8e4, 1.2e5, 1e6],
    "sex": [1, 2],
    "education": [0, 1, 2, 10],
    "marriage": [1, 2, 3],
    "age": [0, 21, 30, 30, 45, 60, 999],
    **dict.fromkeys(PAYMENT_STATUSES, [-2, -1, 0, 0, 1, 2, 3, 8]),
    **dict.fromkeys(["bill_amt1", "bill_amt2", "pay_amt1", "pay_amt2"], AMOUNTS),
    "branch": BRANCHES,
}
MONOTONE_SIGNS = {"limit_bal": -1, "pay_0": 1, "bill_amt1": 1}
START_TIME = datetime(2025, 1, 20)

_PREDICTOR_SCHEMA = ", ".join(f"{p.name} {p.data_type}" for p in PREDICTORS)
_NODE_SCHEMA = "node_id bigint, model_name string, tree_no int"
TABLE_SCHEMAS = {
    "credit_train": f"id bigint, {_PREDICTOR_SCHEMA}, {TARGET} int",
    "credit_test": f"id bigint, {_PREDICTOR_SCHEMA}, {TARGET} int",
    "credit_csv": "file_name string, line_no bigint, folder string, line_text string",
    "score_requests": f"""request_id bigint, id bigint, requested_at time, received_at time,
        {_PREDICTOR_SCHEMA}""",
    "request_outcomes": "request_id bigint, reported_at time, defaulted int",
    "bureau_scores": "id bigint, scored_at time, bureau_p double",
    "explain_tickets": "ticket_id bigint, id bigint, feature string",
    "tree_splits": f"""{_NODE_SCHEMA}, split_feature string, threshold double, left_levels list,
        right_levels list, na_direction string, left_child bigint, right_child bigint, cover double,
        gain double""",
    "tree_leaves": f"{_NODE_SCHEMA}, prediction double, cover double",
    "glm_terms": """term string, kind string, feature string, cat_value string, coefficient double,
        term_mean double""",
    "feature_specs": "feature string, kind string, expected_sign int, reason_text string",
}
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "time": pa.timestamp("us"),
    "list": pa.list_(pa.string()),
}


def write_dataset(
    data_dir: Path, tables: dict[str, list[dict]], part: str = "first"
) -> str:
    """Write one Parquet part file for each table under ``data_dir``."""
    for name, rows in tables.items():
        columns = (column.split() for column in TABLE_SCHEMAS[name].split(","))
        schema = pa.schema(
            (column, ARROW_TYPES[type_name]) for column, type_name in columns
        )
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_dir / f"{part}.parquet"
        )
    return str(data_dir)


def write_csv_files(landing_dir: Path, lines: list[dict]) -> str:
    """Reconstruct the source CSV files from archived lines."""
    for line in sorted(lines, key=lambda line: line["line_no"]):
        (landing_dir / line["folder"]).mkdir(parents=True, exist_ok=True)
        with open(
            landing_dir / line["folder"] / line["file_name"], "a", encoding="utf-8"
        ) as file:
            print(line["line_text"], file=file)
    return str(landing_dir)


def random_record(rng: random.Random) -> dict:
    def random_value(name: str, data_type: str):
        missing_values = (
            [None, math.nan, math.inf, -math.inf] if data_type == "double" else [None]
        )
        return rng.choice(
            missing_values if rng.random() < 0.1 else PREDICTOR_VALUES[name]
        )

    return {p.name: random_value(p.name, p.data_type) for p in PREDICTORS}


def random_tree(
    rng: random.Random, depth: int, predictors=PREDICTORS, low=-1.0
) -> Node:
    """Build a random tree. Leaves are multiples of 1/1024, so margins sum exactly in any order."""
    if depth == 0 or (depth < 3 and rng.random() < 0.15):
        return Leaf(
            0, float(rng.randint(1, 500)), round(rng.uniform(low, 1) * 1024) / 1024
        )
    predictor = rng.choice(predictors)
    na_left = rng.random() < 0.5
    if predictor.categorical:
        levels = [
            str(value) for value in dict.fromkeys(PREDICTOR_VALUES[predictor.name])
        ]
        sampled_levels = rng.sample(levels, rng.randint(len(levels) - 1, len(levels)))
        split_index = rng.randint(0, len(sampled_levels))
        condition = SplitCondition(
            predictor.name,
            na_left,
            None,
            tuple(sampled_levels[:split_index]),
            tuple(sampled_levels[split_index:]),
        )
    else:
        condition = SplitCondition(
            predictor.name, na_left, float(rng.choice(PREDICTOR_VALUES[predictor.name]))
        )
    left, right = (random_tree(rng, depth - 1, predictors, low) for _ in range(2))
    return Split(
        0, left.cover + right.cover, rng.uniform(1, 50), condition, left, right
    )


def csv_line(account: dict) -> str:
    def format_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None or not math.isfinite(value) else str(value)

    return ",".join(format_field(account[name]) for name in ACCOUNT_COLUMN_TYPES)


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(11)

    def make_accounts(ids) -> list[dict]:
        targets = [0, 0, 0, 1, 1, None, 9]
        return [
            {"id": id, **random_record(rng), TARGET: rng.choice(targets)} for id in ids
        ]

    train = make_accounts([*range(-20, 130), 5, 5, 6])
    train += [train[0]] * 60
    test = make_accounts(range(-3, 90))
    test += [{**test[4], "id": 200, TARGET: 0}, {**test[4], "id": 201, TARGET: 1}]
    test += [{**dict.fromkeys(test[0]), "id": 202}]
    test += [{**test[7], "id": 203, "pay_0": 11, "branch": "New", "age": -1}]
    return {
        "credit_train": train,
        "credit_test": test,
        "credit_csv": _make_csv_lines(train, test),
        **_make_activity_tables(rng),
        **_make_model_tables(rng),
    }


def _make_csv_lines(train: list[dict], test: list[dict]) -> list[dict]:
    valid_line = "7,1e+05,1,2,1,+30,0,0,0,0,0,-2,1.5,0,0,0,NA,1"
    malformed_lines = [
        valid_line[:20],
        valid_line + ",1",
        valid_line[1:],
        valid_line * 300,
        valid_line.replace("+30", "37.5"),
        valid_line.replace("+30", "2147483648"),
        valid_line.replace("1.5", "NaN"),
        valid_line.replace("1.5", " 1.5"),
        valid_line.replace("NA", 'N"A'),
        valid_line.replace("NA", '"NA'),
        valid_line.replace("NA", '"N"A'),
        "9" * 19 + valid_line,
    ]
    quoted_line = ",".join(f'"{field}"' for field in valid_line.split(","))
    files = {
        ("train", "a.csv"): [
            *map(csv_line, train),
            "",
            CSV_HEADER,
            valid_line,
            valid_line,
        ],
        ("train", "b +1%.csv"): [*malformed_lines, quoted_line],
        ("test", "c.csv"): [
            *map(csv_line, test),
            valid_line.replace("+30", "3000000000"),
        ],
        ("test", "empty.csv"): [],
    }
    return [
        {"file_name": name, "line_no": line_no, "folder": folder, "line_text": line}
        for (folder, name), lines in files.items()
        for line_no, line in enumerate([CSV_HEADER, *lines], start=1)
    ]


def _make_activity_tables(rng: random.Random) -> dict[str, list[dict]]:
    def random_account_id() -> int | None:
        return rng.choice([5, 5, 5, None, 999, *rng.sample(range(90), 4)])

    def random_timestamp() -> datetime:
        return START_TIME + timedelta(days=8 * rng.randrange(8), hours=2.5)

    requests = []
    for request_id in rng.sample(range(1000, 1180), 180):
        requested_at = random_timestamp()
        delay = timedelta(seconds=rng.choice([-5, 1, 3600, 3600.001, 3e6]))
        requests.append(
            {
                "request_id": request_id,
                "id": random_account_id(),
                "received_at": requested_at + delay,
            }
            | {
                "requested_at": requested_at if rng.random() < 0.9 else None,
                **random_record(rng),
            }
        )
    requests += [{**requests[1], "request_id": i, "id": 77} for i in (1, 2)]
    requests += [requests[0]] * 70 + requests[10:20]
    probabilities = [0.0, 1.0, 0.25, 0.25, 0.5, 0.731, None, math.nan, -1.0, 99.0]
    ticket_features = [
        "pay_0",
        " Limit_Bal ",
        "AGE",
        "branch",
        "pay_1",
        "\tage",
        "",
        None,
    ]
    return {
        "score_requests": rng.sample(requests, len(requests)),
        "request_outcomes": [
            {
                "request_id": rng.randrange(990, 1150),
                "reported_at": random_timestamp(),
                "defaulted": outcome,
            }
            for outcome in rng.choices([0, 0, 1, None], k=400)
        ],
        "bureau_scores": [
            {
                "id": random_account_id() or 0,
                "scored_at": rng.choice([None, START_TIME, random_timestamp()]),
                "bureau_p": p,
            }
            for p in rng.choices(probabilities, k=600)
        ],
        "explain_tickets": [
            {
                "ticket_id": i,
                "id": random_account_id(),
                "feature": rng.choice(ticket_features),
            }
            for i in range(60)
        ],
    }


def _make_model_tables(rng: random.Random) -> dict[str, list[dict]]:
    ensembles = {
        "gbm": [Leaf(0, 100.0, -0.5), *(random_tree(rng, 4) for _ in range(8))],
        "gbm_long": [random_tree(rng, 3) for _ in range(12)],
        "surrogate": [random_tree(rng, 3, PREDICTORS[-2:], low=0.0)],
    }
    splits, leaves = [], []
    for model_index, (name, trees) in enumerate(ensembles.items()):
        for tree_no, tree in enumerate(
            renumber_nodes(trees, 10_000 * model_index), start=1
        ):
            for node, _ in walk(tree):
                row = {"model_name": name, "tree_no": tree_no, **node._asdict()}
                if isinstance(node, Leaf):
                    leaves.append(row)
                else:
                    children = {
                        "left_child": node.left.node_id,
                        "right_child": node.right.node_id,
                    }
                    splits.append(row | condition_to_fields(node.question) | children)

    terms = [("intercept", "intercept", "intercept", None, -0.3, 1.0)]
    for p in PREDICTORS:
        if p.categorical:
            for level in list(dict.fromkeys(PREDICTOR_VALUES[p.name]))[1:]:
                coefficient = rng.uniform(-1, 1)
                frequency = rng.uniform(0, 0.2)
                terms.append(
                    (
                        f"{p.name}.{level}",
                        "level",
                        p.name,
                        str(level),
                        coefficient,
                        frequency,
                    )
                )
        else:
            terms.append(
                (p.name, "numeric", p.name, None, rng.uniform(-1e-5, 1e-5), 40.0)
            )
    term_columns = "term", "kind", "feature", "cat_value", "coefficient", "term_mean"
    return {
        "tree_splits": splits,
        "tree_leaves": leaves,
        "glm_terms": [dict(zip(term_columns, term)) for term in terms],
        "feature_specs": [
            {"feature": p.name, "kind": "categorical" if p.categorical else "numeric"}
            | {
                "expected_sign": MONOTONE_SIGNS.get(p.name, 0),
                "reason_text": f"The account's {p.name}",
            }
            for p in PREDICTORS
        ],
    }
