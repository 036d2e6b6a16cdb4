"""Read and write WARC (ISO 28500) records and files. DataFrames store the raw bytes in a ``record`` column."""

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lastleg.llm.tasks import add_library_to_worker_path
from lastleg.sources.numbering import scan_by_file

BLANK_LINE = b"\r\n\r\n"

_RECORDS_PER_BATCH = 64
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_LINE_END = re.compile(r"[\r\n]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Message(NamedTuple):
    """A WARC record or HTTP response: a start line, header fields, a blank line and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, content: bytes) -> "Message":
        """Parse arbitrary bytes into a message, preserving header order, case and duplicates."""
        header, body = (*_HEADER_END.split(content, 1), b"")[:2]
        first_line, *lines = _LINE_END.split(
            _HEADER_FOLD.sub(" ", header.decode(errors="replace"))
        )
        fields = (line.partition(":") for line in lines)
        return cls(
            first_line,
            [(name.strip(), value.strip()) for name, colon, value in fields if colon],
            body,
        )

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, or None if it is absent. ``name`` must be lowercase."""
        return next(
            (value for field, value in self.fields if field.lower() == name), None
        )


def parse_record(content: bytes) -> tuple[Message, int] | None:
    """Parse a WARC record, or return None if it is malformed.

    Returns the record, with its content block as the body, and the number of bytes missing from that block.
    """
    record = Message.parse(content)
    length = record.get("content-length") or ""
    if not record.first_line.startswith("WARC/") or not re.fullmatch(
        "[0-9]{1,18}", length
    ):
        return None
    return record._replace(body=record.body[: int(length)]), max(
        int(length) - len(record.body), 0
    )


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, adding ``Content-Length`` and omitting fields with no value."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields if value),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def labelled_digest(content: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return f"sha1:{b32encode(hashlib.sha1(content).digest()).decode()}"


def is_digest_mismatch(declared_digest: str | None, content: bytes) -> bool:
    """Return whether a hex or Base32 digest fails to match ``content``.

    A missing digest or an unsupported algorithm does not count as a mismatch.
    """
    algorithm, _, expected = (
        (declared_digest or "").lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") not in (
        actual.hex(),
        b32encode(actual).decode().lower().rstrip("="),
    )


def write_warc(records: DataFrame, folder: str) -> None:
    """Write the non-null ``record`` values to a new folder, as one gzip-compressed WARC file per partition."""
    # The text writer copies bytes verbatim and restores the record terminator as its line separator.
    unterminated_record = expr(
        f"string(substring(record, 1, length(record) - {len(BLANK_LINE)}))"
    )
    records.filter("record IS NOT NULL").select(unterminated_record).write.text(
        folder, "gzip", BLANK_LINE.decode()
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path`` into ``file`` and ``record`` columns, with one row per record.

    Files may be uncompressed, gzipped as a whole or gzipped per record. Spark streams each file through a single task,
    splitting on blank lines, and ``Content-Length`` is used to reassemble blocks that were split. Malformed data and
    records truncated by the end of the file are returned as is.
    """
    add_library_to_worker_path(spark)
    chunks = scan_by_file(
        spark, lambda reader: reader.text(path, lineSep=BLANK_LINE.decode())
    )
    return chunks.selectExpr("file", "binary(value)").mapInArrow(
        _reassemble_batches, "file string, record binary"
    )


def _reassemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        zip(batch[0].to_pylist(), batch[1].to_pylist()) for batch in batches
    )
    for file, file_rows in groupby(rows, itemgetter(0)):
        for records in batched(
            _reassemble_records(map(itemgetter(1), file_rows)), _RECORDS_PER_BATCH
        ):
            yield pa.record_batch({"file": [file] * len(records), "record": records})


def _reassemble_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    for header in filter(None, (chunk.lstrip(b"\r\n") for chunk in chunks)):
        parsed = parse_record(header)
        length = len(header) + len(BLANK_LINE) + parsed[1] if parsed else 0
        content = bytearray(header)
        # A block's trailing CRLF forms a blank line with the terminator's first CRLF, so the split comes 2 bytes early.
        while (
            len(content) < length
            and len(content) != length - 2
            and (chunk := next(chunks, None)) is not None
        ):
            content += BLANK_LINE + chunk
        is_complete = parsed and (len(content) >= length or len(content) == length - 2)
        yield bytes(
            (content + BLANK_LINE)[:length] + BLANK_LINE if is_complete else content
        )
