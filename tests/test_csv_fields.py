"""Test batched parsing of CSV lines into typed columns. All lines, valid or not, are synthetic."""

from riskglass.sources.csv import parse_lines

CSV_SCHEMA = {"id": "bigint", "age": "int", "amount": "double", "branch": "string"}
WELL_FORMED_LINES = {
    "1,2,3.5,a": (1, 2, 3.5, "a"),
    "2,,,": (2, None, None, None),
    '"3","","-1e2",""': (3, None, -100.0, None),
    '+4,+007,+0.10,"a,""b"",é"': (4, 7, 0.1, 'a,"b",é'),
    '5,-0,1e999,""""': (5, 0, float("inf"), '"'),
    f"6,{'0' * 30}1,1e-999, a\r\nb ": (6, 1, 0.0, " a\r\nb "),
    f"{2**63 - 1},{2**31 - 1},1,NULL": (2**63 - 1, 2**31 - 1, 1.0, "NULL"),
    f'{-(2**63)},{-(2**31)},1,","': (-(2**63), -(2**31), 1.0, ","),
}
MALFORMED_LINES = [
    *(
        ",1,1,a",
        '"",1,1,a',
        "1,1,1",
        "1,1,1,a,b",
        '1,1,1,a"b',
        '1,1,1,"a""',
        "1, 1,1,a",
    ),
    *("1,1.0,1,a", "1,0x1,1,a", "1,1,NaN,a", "1,1,1d,a", "1,1,.5,a", "1,٣,1,a"),
    *(
        f"{2**63},1,1,a",
        f"1,{2**31},1,a",
        f"1,{-(2**31) - 1},1,a",
        f"1,{'9' * 5000},1,a",
    ),
]


def test_lines_are_parsed_and_strictly_validated_in_one_arrow_udf(spark):
    lines = [*WELL_FORMED_LINES, *MALFORMED_LINES, "", None, "ID,AGE,AMOUNT,BRANCH"]
    lines_df = spark.createDataFrame([(line,) for line in lines], "line_text string")
    for num_partitions in 1, 8:
        parsed_df = parse_lines(
            lines_df.repartition(num_partitions), CSV_SCHEMA, required=["id"]
        )
        valid_df, malformed_df = parsed_df.filter("well_formed"), parsed_df.filter(
            "NOT well_formed"
        )
        assert parsed_df.columns == ["line_text", *CSV_SCHEMA, "well_formed"]
        assert {row[0]: row[1:-1] for row in valid_df.collect()} == WELL_FORMED_LINES
        assert sorted(row[0] for row in malformed_df.collect()) == sorted(
            MALFORMED_LINES
        )
    plan = valid_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "RLIKE" not in plan


def test_invalid_utf8_bytes_are_replaced(spark):
    lines_df = spark.createDataFrame([(b"1,2,3,a\xffb",)], "raw binary")
    parsed_df = parse_lines(lines_df.selectExpr("string(raw) AS line_text"), CSV_SCHEMA)
    assert parsed_df.select("branch", "well_formed").collect() == [("a�b", True)]
