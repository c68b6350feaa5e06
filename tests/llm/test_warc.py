"""Tests for lossless WARC round trips and the archive byte layout, using synthetic pages."""

import hashlib
import struct
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from riskglass.llm import queries, queries_sql
from riskglass.llm.warc import (
    ArchiveConfig,
    read_archives,
    resolve_revisits,
    write_archives,
)
from riskglass.sources.folders import Folder
from riskglass.sources.small import create_local_dataframe
from tests.comparison import assert_same_rows, run_sql
from tests.llm.samples import collect_row_counts, generate_text

SITE_PAGES = [
    (
        n,
        f"https://example.org/{n}",
        f"<nav>{generate_text('menu', 150)}</nav><p>{generate_text(n, 30)}</p>",
    )
    for n in range(120)
]


def pages(spark, rows):
    df = create_local_dataframe(spark, rows, "page_id bigint, url string, html string")
    return df.selectExpr("*", "0 AS payload", "0 AS original").repartition(2, "page_id")


def test_edge_case_pages_round_trip(spark, many_partitions, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = generate_text(1, 700_000)
    responses = [
        (3, "http://a/3", large_html),
        (4, "http://a/4", small_html),
        (5, "http://a/5", small_html),
        *[(6, "http://a/é b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\0😀")] * 2,
        (7, None, None),
        (None, "", ""),
        (8, "http://a/8", long_html),
    ]
    revisits = [
        (1, "http://a/1", large_html),
        (None, None, large_html),
        (3, "http://a/2", large_html),
    ]
    folder = Folder(spark, str(tmp_path / "odd name %20"))
    write_archives(pages(spark, responses + revisits), folder)
    records_df = resolve_revisits(read_archives(folder))

    expected = Counter()
    for row in responses + revisits:
        payload = (row[2] or "").encode()
        record_fields = (
            ("response", None, payload) if row in responses else ("revisit", 3, None)
        )
        expected[
            row[0], len(payload), hashlib.sha1(payload).hexdigest(), *record_fields
        ] += 1
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_row_counts(records_df, *columns) == expected
    urls = dict(records_df.select("page_id", "url").collect())
    assert (urls[6], urls[7]) == (
        "http://a/%C3%A9%20b%0D%0AWARC-Type:%20x",
        "about:blank",
    )


def test_archives_start_with_dictionary_and_records_decompress_independently(
    spark, output
):
    index_df = write_archives(
        pages(spark, SITE_PAGES),
        output,
        ArchiveConfig(dictionary_bytes=4096, archive_bytes=9000),
    )
    entries = index_df.collect()
    bytes_with_dict = 0
    bytes_without_dict = 0
    assert len({entry.archive for entry in entries}) > 4 and len(entries) == len(
        SITE_PAGES
    )
    for entry in entries:
        archive = Path(output.path, entry.archive).read_bytes()
        magic, dict_size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + dict_size])
        frame = archive[entry.offset : entry.offset + entry.length]
        assert magic == 0x184D2A5D and entry.archive.endswith(".warc.zst")
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(
            f"\r\n\r\n{SITE_PAGES[entry.page_id][2]}\r\n\r\n".encode()
        )
        bytes_with_dict = bytes_with_dict + len(frame)
        bytes_without_dict = bytes_without_dict + len(zstandard.compress(record))
    assert bytes_with_dict < 0.6 * bytes_without_dict


def test_retry_of_uncommitted_write_is_idempotent_and_truncation_is_detected(
    spark, output
):
    captured_at = datetime(2024, 5, 1, tzinfo=UTC)
    output_dir = Path(output.path)
    write_archives(
        pages(spark, SITE_PAGES).sortWithinPartitions("page_id"),
        output,
        captured_at=captured_at,
    )
    archives = sorted(output_dir.glob("*.warc.zst"))
    (output_dir / "index").rename(output_dir / "uncommitted")
    write_archives(
        pages(spark, SITE_PAGES).sortWithinPartitions("page_id"),
        output,
        captured_at=captured_at,
    )
    assert sorted(output_dir.glob("*.warc.zst")) == archives
    with pytest.raises(Exception, match="already exists"):
        write_archives(pages(spark, SITE_PAGES), output)

    archives[0].write_bytes(archives[0].read_bytes()[:-20])
    with pytest.raises(Exception, match="not of the size"):
        read_archives(output).collect()


def test_empty_input_writes_no_archives(spark, output):
    assert write_archives(pages(spark, []), output).isEmpty()
    assert output.names() == ["index"] and read_archives(output).isEmpty()


def test_sample_pages_match_sql(spark, small_dir):
    actual = queries.archived_pages(spark, small_dir).toArrow()
    assert_same_rows(actual, run_sql(queries_sql.ARCHIVED_PAGES, small_dir))
