"""Read and write web pages as dictionary-compressed WARC archives.

Compressing each record separately allows random access by offset, but cannot exploit redundancy
across records. A Zstandard dictionary trained on a sample of records recovers that compression.

Tasks stream archives to the output folder through Arrow file systems. An archive is renamed to its
final name, which includes a content hash, only once it is complete, and is part of the dataset only
once it is listed in the index that Spark commits. This makes task failures, retries and speculative
execution safe.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskglass.llm.documents import null_to_empty
from riskglass.llm.scratch import ScratchSpace, bounded_sample
from riskglass.llm.warc_format import (
    PAGE_ID_FIELD,
    build_dictionary_frame,
    hex_digest,
    build_warcinfo_record,
    labelled_digest,
    build_page_record,
    read_header,
    read_records,
)
from riskglass.operators.joins import broadcast_if_small
from riskglass.sources.folders import Folder

INDEX_DIR = "index"
INDEX_SCHEMA = "page_id bigint, archive string, offset bigint, length bigint"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to_record string,"
    " payload_bytes bigint, payload_digest string, payload binary"
)
SAMPLE_BYTES = 8 * 2**10
# Zstandard dictionary training fails with fewer samples, so samples from small inputs are repeated.
MIN_SAMPLES = 32
BATCH_ROWS, BATCH_BYTES = 512, 4 * 2**20


@dataclass(frozen=True)
class ArchiveConfig:
    """Deduplication, compression and file size settings for writing archives.

    Payloads of at least ``revisit_bytes`` are deduplicated. The dictionary is limited to
    ``dictionary_bytes`` and is trained on the first 8 KiB of at most ``sample_records`` records.
    The writer rolls over to a new archive once the current one reaches ``archive_bytes``.
    """

    revisit_bytes: int = 1000
    dictionary_bytes: int = 110 * 2**10
    sample_records: int = 2000
    level: int = 6
    archive_bytes: int = 2**28


def write_archives(
    pages: DataFrame,
    folder: Folder,
    config: ArchiveConfig = ArchiveConfig(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record for each row of ``page_id``, ``url`` and ``html``, and return the index.

    The index gives each page's ``archive`` and the ``offset`` and ``length`` of its frame. Among
    pages with the same large payload, the one with the largest id is written as a response record
    and the rest as revisit records. Null ids sort lowest, ties are broken by url, and duplicate
    rows produce duplicate records. Null html becomes an empty payload and long html is not
    truncated. A missing url becomes "about:blank", and characters that are invalid in a header are
    percent-encoded. Other columns are ignored. Empty input produces an empty index and no archives.
    The write fails if the folder already has an index.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    normalised_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").cast("binary").alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    page_key = F.struct("page_id", "url")
    hashed_pages = normalised_pages.withColumn(
        "content", F.unhex(F.sha2("payload", 256))
    )
    writer = _ArchiveWriter(
        _get_qualified_uri(folder),
        _train_dictionary(normalised_pages, config, warc_date),
        config,
        warc_date,
    )
    with ScratchSpace() as scratch:
        canonical_pages = scratch.keep(
            hashed_pages.where(F.length("payload") >= config.revisit_bytes)
            .groupBy("content")
            .agg(F.max(page_key).alias("original"), F.count("*").alias("copies"))
            .where("copies > 1")
        )
        records = hashed_pages.join(
            broadcast_if_small(canonical_pages), "content", "left"
        ).select(
            *normalised_pages.columns,
            F.when(F.col("original") != page_key, F.col("original")).alias("original"),
        )
        _map_partitions(records, writer.write, INDEX_SCHEMA).write.parquet(
            (folder / INDEX_DIR).path
        )
    return read_index(folder)


def read_index(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(INDEX_SCHEMA).parquet((folder / INDEX_DIR).path)


def read_archives(folder: Folder) -> DataFrame:
    """Stream the page records from all indexed archives, verifying their digests.

    A revisit record has a null ``payload``, but carries the size and SHA-1 of the original payload
    and the ``record_id`` of its response in ``refers_to_record``. A corrupt archive raises an error.
    """
    uri = _get_qualified_uri(folder)

    def read_partition(archives: Iterator[dict]) -> Iterator[dict]:
        fs, path = _resolve_filesystem(uri)
        for archive in archives:
            with fs.open_input_file(f"{path}/{archive['archive']}") as stream:
                if stream.size() != archive["size"]:
                    raise ValueError(
                        f"{archive['archive']} is not of the size in the index"
                    )
                for headers, block in read_records(stream):
                    if headers["warc-type"] != "warcinfo":
                        yield _parse_page_record(headers, block)

    archives = (
        read_index(folder)
        .groupBy("archive")
        .agg(F.expr("max(offset + length) AS size"))
    )
    return _map_partitions(
        archives.repartition(max(1, archives.count())), read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``refers_to``: the page id of the referenced response for revisit records, else null."""
    revisits = records.where("record_type = 'revisit'")
    responses = records.where("record_type = 'response'")
    response_lookup = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to"
    )
    # One response may have many revisits. Rebalancing lets Spark split the skewed join key.
    resolved = revisits.join(
        response_lookup.distinct().hint("rebalance"), "refers_to_record", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


@dataclass(frozen=True)
class _ArchiveWriter:
    address: str
    dictionary: bytes
    archiving: ArchiveConfig
    date: str

    def write(self, pages: Iterator[dict]) -> Iterator[dict]:
        """Write a partition's pages to archives, rolling over by size, and yield their index rows."""
        for archive_no, first_page in enumerate(pages):
            stem = f"part-{TaskContext.get().partitionId():05d}-{archive_no:03d}"
            yield from self._fill(stem, chain([first_page], pages))

    def _fill(self, stem: str, pages: Iterator[dict]) -> Iterator[dict]:
        compressor = zstandard.ZstdCompressor(
            self.archiving.level,
            zstandard.ZstdCompressionDict(self.dictionary),
            write_checksum=True,
        )
        fs, path = _resolve_filesystem(self.address)
        fs.create_dir(path)
        temp_path = f"{path}/.{stem}-{uuid.uuid4().hex}.draft"
        warcinfo = build_warcinfo_record(self.date, f"{self.address}/{stem}")
        preamble = build_dictionary_frame(self.dictionary) + compressor.compress(
            warcinfo
        )
        content_hash = hashlib.sha1(preamble)
        size = len(preamble)
        index_entries = []
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            stream.write(preamble)
            for page in pages:
                frame = compressor.compress(build_page_record(page, self.date))
                stream.write(frame)
                content_hash.update(frame)
                index_entries.append((page["page_id"], size, len(frame)))
                size += len(frame)
                if size >= self.archiving.archive_bytes:
                    break
        archive_name = f"{stem}-{content_hash.hexdigest()[:16]}.warc.zst"
        fs.move(temp_path, f"{path}/{archive_name}")
        for page_id, offset, length in index_entries:
            yield {
                "page_id": page_id,
                "archive": archive_name,
                "offset": offset,
                "length": length,
            }


def _train_dictionary(pages: DataFrame, config: ArchiveConfig, warc_date: str) -> bytes:
    truncated_pages = pages.withColumns(
        {c: F.substring(c, 1, SAMPLE_BYTES) for c in ("url", "payload")}
    )
    sampled_pages = bounded_sample(
        truncated_pages, config.sample_records, F.xxhash64("page_id", "url")
    )
    samples = [
        build_warcinfo_record(warc_date, ""),
        *(
            build_page_record(row.asDict(), warc_date)
            for row in sampled_pages.collect()
        ),
    ]
    samples *= -(-MIN_SAMPLES // len(samples))
    dictionary = zstandard.train_dictionary(
        config.dictionary_bytes, samples, level=config.level
    )
    return dictionary.as_bytes()


def _parse_page_record(headers: dict[str, str], block: bytes) -> dict:
    http_message = io.BytesIO(block)
    http_message.readline()
    http_headers = read_header(http_message)
    payload = http_message.read() if headers["warc-type"] == "response" else None
    if (
        payload is not None
        and labelled_digest(payload) != headers["warc-payload-digest"]
    ):
        raise ValueError(
            f"record {headers['warc-record-id']} does not match its digest"
        )
    page_id = headers.get(PAGE_ID_FIELD.lower())
    return {
        "page_id": None if page_id is None else int(page_id),
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_bytes": (
            int(http_headers["content-length"]) if payload is None else len(payload)
        ),
        "payload_digest": hex_digest(headers["warc-payload-digest"]),
        "payload": payload,
    }


def _get_qualified_uri(folder: Folder) -> str:
    fs, hadoop_path = folder.locate()
    return fs.makeQualified(hadoop_path).toString()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` in small batches to limit memory use."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                yield from batch.slice(start, BATCH_ROWS).to_pylist()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffered_bytes += len(row.get("payload") or b"")
            if buffered_bytes >= BATCH_BYTES or len(buffer) == BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)
