"""Test parsing of CSV files with unknown schemas. All lines, valid or not, are synthetic."""

from riskglass.sources import csv
from riskglass.sources.folders import WorkingTable


def test_column_positions_are_resolved_once_per_file(
    spark, tmp_path, monkeypatch, capsys
):
    (tmp_path / "a b+c.csv").write_text('ID,town\n1,"x, y"\n2,br"oken\n3,too,many\n')
    (tmp_path / "other.csv").write_text("rate,id\n0.5,4\n,5\n")
    monkeypatch.setattr(
        csv, "WorkingTable", lambda df: df.explain() or WorkingTable(df)
    )
    valid_df, malformed_df = csv.parse_by_headers(csv.read_lines(spark, str(tmp_path)))
    actual = sorted(valid_df.select("id", "town", "rate").collect())
    assert actual == [(1, "x, y", None), (4, None, 0.5), (5, None, None)]
    assert sorted(malformed_df.collect()) == [
        ("a b+c.csv", '2,br"oken'),
        ("a b+c.csv", "3,too,many"),
    ]
    per_line_plan, per_file_plan = capsys.readouterr().out.split("BroadcastExchange", 1)
    assert "array_position" not in per_line_plan and per_file_plan
