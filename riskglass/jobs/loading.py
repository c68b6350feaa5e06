"""Load raw CSV extracts into typed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskglass.operators.records import append_rows, repartition_if_small
from riskglass.sources.book import ACCOUNT_COLUMN_TYPES
from riskglass.sources.csv import parse_by_headers, parse_lines, read_lines
from riskglass.sources.folders import Folder, WorkingTable
from riskglass.sources.tables import write_tables

QUARANTINE = "quarantine"
LINE_COLUMNS = ("file_name", "line_text")


def parse_accounts(lines_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse CSV data lines into account records. Lines without an id are marked as malformed."""
    return parse_lines(
        lines_df.select(*keep, *LINE_COLUMNS), ACCOUNT_COLUMN_TYPES, required=["id"]
    )


def load_extracts(
    extracts: Mapping[str, DataFrame], output: Folder
) -> dict[str, DataFrame]:
    """Write each named CSV extract as a typed table and return the written tables.

    Valid lines go to their extract's table; the rest go to ``quarantine`` with file name and text.
    """
    line_dfs = {name: df.select(*LINE_COLUMNS) for name, df in extracts.items()}
    is_valid = F.col("well_formed")
    source_line = F.struct("folder", *LINE_COLUMNS)
    routed_df = parse_accounts(
        repartition_if_small(append_rows(line_dfs, "folder")), keep=["folder"]
    ).select(
        *ACCOUNT_COLUMN_TYPES,
        F.when(~is_valid, source_line).alias("line"),
        F.when(is_valid, F.col("folder")).otherwise(QUARANTINE).alias("table"),
    )
    with WorkingTable(routed_df) as staged:
        columns_by_table = dict.fromkeys(extracts, ACCOUNT_COLUMN_TYPES) | {
            QUARANTINE: ["line.*"]
        }
        tables = {
            name: staged.rows.filter(F.col("table") == name).select(*columns)
            for name, columns in columns_by_table.items()
        }
        written_tables = write_tables(output, tables)
    return {name: written_tables[name] for name in extracts}


def load_csv_folder(input_dir: str, output: Folder) -> DataFrame:
    """Load a folder of CSV files with headers into the typed ``records`` table and return it.

    Malformed lines are written to ``quarantine`` with their file name.
    """
    records_df, malformed_df = parse_by_headers(read_lines(output.spark, input_dir))
    if not records_df.columns:
        raise ValueError(f"no file in {input_dir} has a header")
    return write_tables(output, {"records": records_df, QUARANTINE: malformed_df})[
        "records"
    ]
