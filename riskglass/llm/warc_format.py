"""WARC 1.1 record encoding and parsing for dictionary-compressed Zstandard archives.

An archive begins with a skippable frame that holds the dictionary. Each record is compressed as a
separate frame, which allows random access by offset.
"""

from __future__ import annotations

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

import zstandard

VERSION = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "X-Page-Id"


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record for a page, or a revisit record if it has an ``original``."""
    payload = page["payload"]
    original = page.get("original")
    digest = labelled_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _encode_record(
        fields,
        b"HTTP/1.1 200 OK\r\n"
        + _encode_header(http_headers)
        + (b"" if original else payload),
    )


def build_warcinfo_record(date: str, archive_name: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, archive_name),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        fields, b"software: riskglass\r\nformat: WARC File Format 1.1\r\n"
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    return DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (lowercase keys) and block. Raise on corrupt input."""
    decompressed = zstandard.ZstdDecompressor(_read_dictionary(archive)).stream_reader(
        archive, read_across_frames=True
    )
    reader = io.BufferedReader(decompressed)
    while version := reader.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("not the start of a WARC record")
        fields = read_header(reader)
        block = reader.read(int(fields["content-length"]))
        if reader.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(f"record {fields['warc-record-id']} is cut short")
        yield fields, block


def read_header(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def hex_digest(digest: str) -> str:
    return base64.b32decode(digest.removeprefix("sha1:")).hex()


def _read_dictionary(archive: BinaryIO) -> zstandard.ZstdCompressionDict:
    if archive.read(len(DICTIONARY_MAGIC)) != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary")
    (size,) = struct.unpack("<I", archive.read(4))
    return zstandard.ZstdCompressionDict(archive.read(size))


def _encode_record(fields: Mapping, block: bytes) -> bytes:
    header = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    return b"".join([VERSION, _encode_header(header), block, BLANK_LINE])


def _encode_header(fields: Mapping) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(page: Mapping) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)
