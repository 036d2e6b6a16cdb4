"""Derive metadata and plain-text records from WARC response records.

Each derived record references its source response in ``WARC-Refers-To`` and copies its target URI, date and digests.
The metadata record also contains the response's WARC and HTTP headers, and links to the text record. Record IDs are
deterministic, so reruns and task retries produce identical bytes. No shuffle is required.
"""

import json
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lastleg.llm.arrays import iter_text_slices
from lastleg.llm.tasks import add_library_to_worker_path
from lastleg.llm.warc import (
    Message,
    is_digest_mismatch,
    format_record,
    labelled_digest,
    parse_record,
)
from lastleg.llm.web_pages import Page, extract_payload, parse_page

_DERIVED_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
    "source_block_digest string, source_payload_digest string, block_digest string, content_length bigint, "
    "problem string, record binary"
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


def build_derivatives(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per derived record, with its main header fields as columns and its bytes in ``record``.

    Each response in the input's ``record`` column produces a ``metadata`` record. HTML and other text responses also
    produce a ``conversion`` record with the full text, even if that is empty. Other record types are skipped.

    ``problem`` flags a response as ``truncated`` (by the crawler or later), ``digest mismatch`` or ``undecodable``.
    Invalid or null records produce one row with ``problem`` set to ``malformed`` and all other derived columns null.
    Duplicate responses produce duplicate rows, and empty input produces an empty result.

    The ``carry`` columns are passed through from the input unless they collide with an output column. All other input
    columns are ignored.
    """
    add_library_to_worker_path(records.sparkSession)
    derived_schema = StructType.fromDDL(_DERIVED_SCHEMA)
    carry_columns = [name for name in carry if name.lower() not in derived_schema.names]
    arrow_schema = to_arrow_schema(derived_schema)

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["record"]):
                results = [
                    _derive_records(content or b"")
                    for content in batch["record"][row_slice].to_pylist()
                ]
                source_indices = pa.array(
                    [index for index, rows in enumerate(results) for _ in rows],
                    pa.int64(),
                )
                derived_batch = pa.RecordBatch.from_pylist(
                    [row for rows in results for row in rows], arrow_schema
                )
                carry_arrays = [
                    batch[name][row_slice].take(source_indices)
                    for name in carry_columns
                ]
                yield pa.record_batch(
                    [*carry_arrays, *derived_batch.columns],
                    [*carry_columns, *derived_schema.names],
                )

    source = records.select(*carry_columns, "record")
    return source.mapInArrow(
        derive_batches, StructType([*source.schema.fields[:-1], *derived_schema])
    )


def _derive_records(content: bytes) -> list[dict]:
    if not (parsed := parse_record(content)):
        return [{"problem": "malformed"}]
    source, missing_bytes = parsed
    if (source.get("warc-type") or "").lower() != "response":
        return []

    response = (
        Message.parse(source.body)
        if source.body.startswith(b"HTTP/")
        else Message("", [], source.body)
    )
    block_digest = source.get("warc-block-digest")
    payload_digest = source.get("warc-payload-digest")
    payload, problem = extract_payload(response), None
    # Some crawlers compute the payload digest over the raw body, including chunked transfer encoding.
    payload_mismatch = is_digest_mismatch(
        payload_digest, payload
    ) and is_digest_mismatch(payload_digest, response.body)
    if missing_bytes or source.get("warc-truncated"):
        problem = "truncated"
    elif payload_mismatch or is_digest_mismatch(block_digest, source.body):
        problem = "digest mismatch"
    try:
        page = parse_page(response)
    except ValueError:
        page, problem = None, problem or "undecodable"

    lineage = {
        "refers_to": source.get("warc-record-id"),
        "target_uri": source.get("warc-target-uri"),
        "warc_date": source.get("warc-date"),
        "source_block_digest": block_digest or labelled_digest(source.body),
        "source_payload_digest": payload_digest or labelled_digest(payload),
        "problem": problem,
    }
    conversions = (
        [_build_derived_record("conversion", page.text, lineage)] if page else []
    )
    links = [
        ("WARC-Concurrent-To", conversion["record_id"]) for conversion in conversions
    ]
    return [
        _build_derived_record(
            "metadata", _build_metadata_json(source, response, page), lineage, links
        ),
        *conversions,
    ]


def _build_metadata_json(source: Message, response: Message, page: Page | None) -> str:
    metadata = {
        "warc_headers": source.fields,
        "http_status": response.first_line,
        "http_headers": response.fields,
        "payload_length": len(extract_payload(response)),
        "page": page
        and {
            "title": page.title,
            "language": page.language,
            "metas": page.metas,
            "links": page.links,
        },
    }
    return json.dumps(metadata, ensure_ascii=False, separators=(",", ":"))


def _build_derived_record(
    warc_type: str,
    text: str,
    lineage: dict,
    extra_fields: Sequence[tuple[str, str]] = (),
) -> dict:
    block = text.encode(errors="replace")
    record_key = " ".join([warc_type, *(value or "" for value in lineage.values())])
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
    digest = labelled_digest(block)
    fields = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", lineage["warc_date"]),
        ("WARC-Target-URI", lineage["target_uri"]),
        ("WARC-Refers-To", lineage["refers_to"]),
        *extra_fields,
        ("Source-Block-Digest", lineage["source_block_digest"]),
        ("Source-Payload-Digest", lineage["source_payload_digest"]),
        ("WARC-Block-Digest", digest),
        ("Content-Type", _CONTENT_TYPES[warc_type]),
    ]
    columns = {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": digest,
        "content_length": len(block),
    }
    return {**lineage, **columns, "record": format_record(fields, block)}
