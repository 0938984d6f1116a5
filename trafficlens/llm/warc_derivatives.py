"""Metadata and plain-text records derived from archived web responses.

Every WARC response becomes two linked records: a ``metadata`` record with the
source's headers and digests, and a ``conversion`` record with the plain text.
Both refer to the response by its record id. Ids are derived from the response's
id, so a repeated run makes the same records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.main_text import text_blocks

END = "\r\n\r\n"  # ends the header of a record, and the record
_SCHEMA = (
    "array<struct<record_type:string,record_id:string,refers_to:string,target_uri:string,"
    "block_digest:string,content_length:long,record:string>>"
)
_FIELDS = ("record_type", "record_id", "refers_to", "target_uri", "block_digest", "content_length", "record")
_KIND = pa.list_(pa.struct([(name, pa.int64() if name == "content_length" else pa.string()) for name in _FIELDS]))

_CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")


def plain_text(html: str) -> str:
    """The visible text of a page, one line per block, with character references decoded."""
    return "\n".join(block.text for block in text_blocks(html))


def header_fields(head: bytes) -> list[tuple[str, str]]:
    """Lower-case name and value of every header field in order, the first line aside; continued lines are joined."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).splitlines()[1:]
    pairs = (line.partition(":") for line in lines if ":" in line)
    return [(name.strip().lower(), value.strip()) for name, _, value in pairs]


def unchunked(body: bytes) -> bytes:
    """A body without its chunk sizes; one that is not chunked, since it was stored decoded, comes back as it is."""
    parts, at = [], 0
    while (size := _CHUNK.match(body, at)) and int(size[1], 16):
        end = size.end() + int(size[1], 16)
        parts.append(body[size.end() : end])
        at = end + (2 if body[end : end + 2] == b"\r\n" else 1)
    return b"".join(parts) if parts or size else body


def _inflated(body: bytes, window: int) -> bytes:
    """What can be read of zlib, gzip or raw deflate data, which may be cut off or broken."""
    parts = []
    while body:
        reader = zlib.decompressobj(window)
        try:
            for start in range(0, len(body), 4096):
                parts.append(reader.decompress(body[start : start + 4096]))
                if reader.eof:
                    break
        except zlib.error:
            break
        body = reader.unused_data + body[start + 4096 :] if reader.eof else b""
    return b"".join(parts)


def decoded_body(body: bytes, codings: list[str]) -> bytes | None:
    """A body without its codings, named in the order in which they were applied; None if one is unknown."""
    for coding in reversed(codings):
        if coding == "chunked":
            body = unchunked(body)
        elif coding in ("gzip", "x-gzip"):
            body = _inflated(body, 31) if body.startswith(b"\x1f\x8b") else body
        elif coding == "deflate":
            body = _inflated(body, 15) or _inflated(body, -15) or body
        elif coding != "identity":
            return None
    return body


def _digest(block: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(block).digest()).decode()


def _digest_agrees(stated: str, payload: bytes) -> str:
    """Whether a stated SHA-1 (base 32 or hexadecimal) is that of the payload."""
    algorithm, _, value = stated.partition(":")
    if algorithm.lower() != "sha1":
        return "unknown"
    raw = hashlib.sha1(payload).digest()
    return "yes" if value.upper() in (b32encode(raw).decode(), raw.hex().upper()) else "no"


def _record(kind: str, source: dict[str, str], identity: str, content_type: str, block: str) -> dict:
    data = block.encode(errors="replace")
    digest = _digest(data)
    header = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {identity}",
        f"WARC-Refers-To: {source['warc-record-id']}",
        *(f"{name}: {source[name.lower()]}" for name in ("WARC-Target-URI", "WARC-Date") if name.lower() in source),
        f"WARC-Block-Digest: {digest}",
        f"Content-Type: {content_type}",
        f"Content-Length: {len(data)}",
    ]
    values = (kind, identity, source["warc-record-id"], source.get("warc-target-uri"), digest, len(data))
    return dict(zip(_FIELDS, (*values, "\r\n".join(header) + END + data.decode())))


def derive(record: bytes | None) -> list[dict]:
    """The derived records of one response record; none for anything else."""
    head, _, block = (record or b"").partition(b"\r\n\r\n")
    source_fields = header_fields(head)
    source = dict(source_fields)
    if not head.startswith(b"WARC/") or source.get("warc-type", "").lower() != "response" or "warc-record-id" not in source:
        return []
    if source.get("content-length", "").isdigit():
        block = block[: int(source["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    http_fields = header_fields(http)
    name = source["warc-record-id"]
    metadata_id, conversion_id = (f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {kind}').urn}>" for kind in ("metadata", "conversion"))
    kind = dict(http_fields).get("content-type", "")
    codings = ",".join(v for name in ("content-encoding", "transfer-encoding") for k, v in http_fields if k == name).lower().split(",")
    body = None
    if "text/" in kind.lower() or "application/xhtml+xml" in kind.lower():
        body = decoded_body(payload, [coding.strip() for coding in codings if coding.strip()])
    readable = body is not None
    stated = source.get("warc-payload-digest")
    lines = [
        *([f"conversion: {conversion_id}"] if readable else []),
        *(f"source-{key}: {value}" for key, value in source_fields),
        *([f"payload-digest-agrees: {_digest_agrees(stated, payload)}"] if stated else []),
        f"http-status: {http.splitlines()[0].decode(errors='replace') if http else ''}",
        *(f"http-{key}: {value}" for key, value in http_fields),
    ]
    out = [_record("metadata", source, metadata_id, "application/warc-fields", "\r\n".join(lines) + "\r\n")]
    if readable:
        charset = re.search(r"charset=[\"']?([\w-]+)", kind, re.I)
        try:
            text = body.decode(charset[1] if charset else "utf-8", errors="replace")
        except LookupError:
            text = body.decode(errors="replace")
        text = plain_text(text) if "html" in kind.lower() else text
        out.append(_record("conversion", source, conversion_id, "text/plain; charset=utf-8", text))
    return out


def derivatives(responses: DataFrame, column: str = "record") -> DataFrame:
    """One row per derived record, with all other columns of ``responses``.

    ``column`` holds whole WARC records. Nulls, broken records, records of another
    type and records without an id give no rows. A response whose
    payload is not text, or is compressed by other means than gzip and deflate,
    gives a metadata record only.
    ``record`` is the derived record without its closing line ends.
    """

    @F.arrow_udf(_SCHEMA)
    def run(records: pa.Array) -> pa.Array:
        return pa.array((derive(value.as_py()) for value in records), _KIND, size=len(records))

    others = [name for name in responses.columns if name != column and name not in _FIELDS]
    derived = responses.select(*others, run.asNondeterministic()(F.col(column).cast("binary")).alias("_tl_derived"))
    return derived.select(*others, F.inline("_tl_derived"))


def write_warc(records: DataFrame, folder: str) -> None:
    """Write derived records as WARC files, one per partition, to a new folder."""
    records.select("record").write.option("lineSep", END).text(folder)
