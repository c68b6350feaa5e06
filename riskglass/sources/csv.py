"""Strict line-by-line CSV parsing.

Spark's CSV parser repairs stray quotes and accepts text such as ``NaN`` or ``1d`` as numbers.
Malformed credit records must be quarantined instead, so each line is validated before parsing:
commas separate fields, double quotes may enclose a whole field and are escaped by doubling,
whitespace is not trimmed, and an empty field is null. Records never span lines, so a file of any
size can be split across tasks.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.operators.joins import broadcast_if_small
from riskglass.sources.fields import parse_typed_fields
from riskglass.sources.folders import WorkingTable, checkpoint
from riskglass.sources.small import collect_small

# Possessive quantifiers keep matching time linear and stack depth constant on very long lines.
INTEGER = r"[+-]?+[0-9]++"
DECIMAL = INTEGER + r"(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
WHOLE_FIELDS = rf"\A{FIELD}(?:,{FIELD})*+\z"
NUMBER_PATTERNS = {"int": INTEGER, "bigint": INTEGER, "double": DECIMAL}
TYPES_BY_WIDTH = ("int", "bigint", "double", "string")
ARROW_TYPES = dict(
    zip(TYPES_BY_WIDTH, [pa.int32(), pa.int64(), pa.float64(), pa.string()])
)
MAX_COLUMNS = 10_000

# Spark writes an extract as a folder of part files, so the folder name is used as its file name.
PART_FILE = r"/part-[0-9]{5,}-[0-9a-f]{8}-[^/]*$"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a folder as lines, with their source file and a sortable ``position``."""
    text_df = spark.read.option("recursiveFileLookup", True).text(folder)
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    return text_df.select(
        *_line_columns(), "_metadata.file_path", position.alias("position")
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Return a streaming DataFrame of the lines of files that land in a folder."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    # Extracts often keep their old timestamps when moved in, so never skip a file based on age.
    return reader.option("maxFileAge", "36500d").text(folder).select(*_line_columns())


def parse_lines(
    lines: DataFrame, schema: Mapping[str, str], required: Sequence[str] = ()
) -> DataFrame:
    """Parse data lines into the typed columns of ``schema`` and add a ``well_formed`` flag.

    The header is the schema's column names in upper case. It is skipped wherever it occurs, as are
    empty lines. The typed columns are only meaningful for well-formed lines.
    """
    # Arrow's regex engine never backtracks and does not support possessive quantifiers.
    patterns = [
        re.sub(r"([*+?])\+", r"\1", _field_pattern(dtype)) for dtype in schema.values()
    ]
    columns = [
        pa.field(name, ARROW_TYPES[schema[name]], name not in required)
        for name in schema
    ]
    ddl_fields = [f"{sql.identifier(name)} {dtype}" for name, dtype in schema.items()]

    @F.arrow_udf(", ".join([*ddl_fields, "well_formed boolean"]))
    def parse(batch: pa.Array) -> pa.Array:
        return parse_typed_fields(batch, patterns, columns)

    line = F.col("line_text")
    header = ",".join(schema).upper()
    parsed = _prevent_inlining(parse(F.make_valid_utf8(line)))
    parsed_df = lines.filter(~line.isin("", header)).withColumn("_parsed", parsed)
    return parsed_df.select("*", "_parsed.*").drop("_parsed")


def infer_column_types(lines: DataFrame, position: str = "position") -> DataFrame:
    """Infer the narrowest type for each column of each file, using every valid line.

    A file's first line is its header. A line is valid if its quotes enclose whole fields and its
    field count matches the header's.
    """
    first_line = F.min_by("line_text", position).alias("line_text")
    headers_df = checkpoint(lines.groupBy("file_name").agg(first_line))
    columns_df = _with_fields(headers_df).select(
        "file_name",
        F.size("fields").alias("width"),
        F.posexplode("fields").alias("place", "column_name"),
    )
    valid_df = (
        lines.filter(F.col("line_text") != "")
        .filter(F.col("line_text").rlike(WHOLE_FIELDS))
        .join(broadcast_if_small(headers_df), ["file_name", "line_text"], "left_anti")
    )
    stats_df = (
        _with_fields(valid_df)
        .select(
            "file_name",
            F.size("fields").alias("width"),
            F.posexplode("fields").alias("place", "field"),
        )
        .select(
            "file_name",
            "width",
            "place",
            _infer_type_index(F.col("field")).alias("type_no"),
        )
        .groupBy("file_name", "width", "place")
        .agg(
            F.max("type_no").alias("type_no"),
            F.count("*").alias("n_rows"),
            F.count("type_no").alias("n_filled"),
        )
    )
    type_name = F.get(F.lit(list(TYPES_BY_WIDTH)), "type_no")
    return columns_df.join(stats_df, ["file_name", "width", "place"], "left").select(
        "file_name",
        (F.col("place") + 1).alias("column_no"),
        F.lower("column_name").alias("column_name"),
        F.coalesce(type_name, F.lit("string")).alias("inferred_type"),
        F.zeroifnull("n_rows").alias("n_rows"),
        F.zeroifnull(F.col("n_rows") - F.col("n_filled")).alias("n_null"),
    )


def parse_by_headers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse files of unknown schema once, returning the typed records and the malformed lines.

    Each file's first line is its header. Columns are merged across files by lowercase name and are
    null where a file lacks them. Each column gets the narrowest type that fits all its values. A
    line is malformed unless its quotes enclose whole fields and its field count matches its header.
    """
    lines = lines.filter(F.col("line_text") != "")
    first_lines_df = lines.groupBy("file_path").agg(
        F.min(F.struct("position", "line_text")).alias("first")
    )
    headers_df = checkpoint(
        _with_fields(
            first_lines_df.withColumn("line_text", F.lower("first.line_text"))
        ).selectExpr("file_path", "first.line_text AS header", "fields AS names")
    )
    columns_df = headers_df.selectExpr("posexplode(names) AS (place, name)").filter(
        "name != ''"
    )
    positions = collect_small(
        columns_df.groupBy("name").max("place"), MAX_COLUMNS, "columns"
    )
    names = [name for name, _ in sorted(positions, key=lambda row: row[::-1])]

    line = F.col("line_text")
    raw_cols = [F.col(f"field_{i}") for i in range(len(names))]
    positions_sql = ", ".join(
        f"int(array_position(names, {sql.literal(n)})) - 1" for n in names
    )
    layouts_df = headers_df.selectExpr(
        "file_path",
        "header",
        "size(names) AS width",
        f"array({positions_sql}) AS places",
    )
    data_df = lines.join(broadcast_if_small(layouts_df), "file_path").filter(
        line != F.col("header")
    )
    is_valid = (~line.contains('"') | line.rlike(WHOLE_FIELDS)) & (
        F.size("fields") == F.col("width")
    )
    field_exprs = [f"get(fields, places[{i}])" for i in range(len(names))]
    parsed_df = WorkingTable(
        _with_fields(data_df).select(
            F.when(~is_valid, F.struct(_file_name("file_path"), line)).alias("damaged"),
            *[
                F.expr(f"nullif({expr}, '') AS field_{i}")
                for i, expr in enumerate(field_exprs)
            ],
        )
    ).rows
    valid_df = parsed_df.filter("damaged IS NULL")
    stats_df = valid_df.select(
        F.array(*[F.max(_infer_type_index(col)) for col in raw_cols]), F.count("*")
    )
    dtypes = [
        TYPES_BY_WIDTH[-1 if index is None else index] for index in stats_df.first()[0]
    ]
    typed_cols = [
        col.cast(dtype).alias(name) for col, dtype, name in zip(raw_cols, dtypes, names)
    ]
    return valid_df.select(*typed_cols), parsed_df.filter("damaged IS NOT NULL").select(
        "damaged.*"
    )


def _infer_type_index(field: Column) -> Column:
    """Return the ``TYPES_BY_WIDTH`` index of a field's narrowest type, or null if it is empty."""
    as_long = field.try_cast("bigint")
    integer_type = F.when(as_long.between(-(2**31), 2**31 - 1), 0).when(
        as_long.isNotNull(), 1
    )
    return (
        F.when(field.rlike(rf"\A{INTEGER}\z"), integer_type.otherwise(2))
        .when(field.rlike(rf"\A{DECIMAL}\z"), 2)
        .when(field != "", 3)
    )


def _line_columns() -> list[Column]:
    return [_file_name("_metadata.file_path"), F.col("value").alias("line_text")]


def _file_name(path: str) -> Column:
    extract_path = F.regexp_replace(path, PART_FILE, "")
    encoded_name = F.replace(
        F.substring_index(extract_path, "/", -1), F.lit("+"), F.lit("%2B")
    )
    return F.url_decode(encoded_name).alias("file_name")


def _field_pattern(data_type: str) -> str:
    if data_type == "string":
        return FIELD
    number_pattern = f"(?:{NUMBER_PATTERNS[data_type]})?+"
    return f'(?:"{number_pattern}"|{number_pattern})'


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` array column containing each line's unquoted fields."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    line = F.col("line_text")
    tokens = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(rf"\G({FIELD}),"))
    fields = F.when(line.contains('"'), F.transform(tokens, unquote)).otherwise(
        F.split(line, ",")
    )
    return lines.withColumn("fields", _prevent_inlining(fields))


def _prevent_inlining(expr: Column) -> Column:
    """Wrap an expression in a generator so it is not re-evaluated in each filter that uses it."""
    return F.explode(F.array(expr))
