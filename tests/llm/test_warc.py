"""Tests for WARC I/O and derivatives. All records are synthetic, and some are deliberately corrupted."""

import gzip
import json
import zlib

import pytest

from lastleg.llm.warc import (
    Message,
    is_digest_mismatch,
    format_record,
    labelled_digest,
    parse_record,
    read_warc,
    write_warc,
)
from lastleg.llm.warc_derivatives import build_derivatives
from lastleg.llm.web_pages import parse_page

HTML = (
    '<html lang="fr"><head><title>A &amp; B</title><meta name="k" content="v"><script>x="</p>"</script></head>'
    '<body><!-- note --><![odd]><h1>Caf&eacute;</h1><p>one  <b>two</b><br>trés <a href="/next">link</a>'
).encode()


def http(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def response(name, block, *fields, warc_type="response"):
    id_fields = [
        ("WARC-Record-ID", f"<urn:test:{name}>"),
        ("WARC-Target-URI", f"http://example.org/{name}"),
    ]
    return format_record(
        [
            ("WARC-Type", warc_type),
            ("WARC-Date", "2020-01-02T03:04:05Z"),
            *id_fields,
            *fields,
        ],
        block,
    )


def collect_derivatives(spark, records):
    df = spark.createDataFrame(
        [(i, r, "own") for i, r in enumerate(records)],
        "n int, record binary, problem string",
    )
    return sorted(
        build_derivatives(df, carry=["n", "problem"]).collect(), key=lambda row: row.n
    )


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    block = http(
        HTML, "Content-Type: text/html", "Set-Cookie: a", "set-cookie: b,", "\tc"
    )
    digests = [
        ("WARC-Block-Digest", labelled_digest(block)),
        ("WARC-Payload-Digest", labelled_digest(HTML)),
    ]
    source = response("a", block, *digests, ("WARC-IP-Address", "192.0.2.1"))
    rows = collect_derivatives(spark, [source, source])
    metadata, conversion = (parse_record(row.record)[0] for row in rows[:2])

    assert [row[1:] for row in rows[:2]] == [row[1:] for row in rows[2:]]
    assert conversion.body.decode() == "Café\none two\ntrés link"
    assert (
        metadata.get("warc-concurrent-to")
        == conversion.get("warc-record-id")
        != metadata.get("warc-record-id")
    )
    for row, record in zip(rows, (metadata, conversion)):
        assert (row.problem, row.refers_to, record.get("warc-refers-to")) == (
            None,
            "<urn:test:a>",
            "<urn:test:a>",
        )
        assert (record.get("warc-target-uri"), record.get("warc-date")) == (
            "http://example.org/a",
            "2020-01-02T03:04:05Z",
        )
        assert (
            record.get("source-block-digest"),
            record.get("source-payload-digest"),
        ) == (digests[0][1], digests[1][1])
        assert (
            record.get("warc-block-digest")
            == row.block_digest
            == labelled_digest(record.body)
        )
    assert json.loads(metadata.body) == {
        "warc_headers": list(map(list, parse_record(source)[0].fields)),
        "http_status": "HTTP/1.1 200 OK",
        "http_headers": [
            ["Content-Type", "text/html"],
            ["Set-Cookie", "a"],
            ["set-cookie", "b, c"],
        ],
        "payload_length": len(HTML),
        "page": {
            "title": "A & B",
            "language": "fr",
            "metas": [{"name": "k", "content": "v"}],
            "links": [{"element": "a", "url": "/next"}],
        },
    }


def test_handles_malformed_and_edge_case_records(spark):
    text_block = http(b"word " * 200_000, "Content-Type: text/plain")
    records = [
        None,
        b"no record",
        response("request", b"GET / HTTP/1.1\r\n\r\n", warc_type="request"),
        response("image", http(b"\xff\xd8", "Content-Type: image/jpeg")),
        response("empty", http(b"", "Content-Type: text/html")),
        response("cut", text_block)[:-9],
        response(
            "altered", text_block, ("WARC-Block-Digest", labelled_digest(b"other"))
        ),
        response(
            "broken",
            http(b"plain", "Content-Type: text/html", "Content-Encoding: gzip"),
        ),
    ]
    rows = collect_derivatives(spark, records)
    expected_problems = {
        0: "malformed",
        1: "malformed",
        3: None,
        4: None,
        5: "truncated",
        6: "digest mismatch",
        7: "undecodable",
    }
    assert {row.n: row.problem for row in rows} == expected_problems
    assert [row.n for row in rows if row.warc_type == "metadata"] == [3, 4, 5, 6, 7]
    assert {
        row.n: row.content_length for row in rows if row.warc_type == "conversion"
    } == {4: 0, 5: 999_995, 6: 10**6}


@pytest.mark.parametrize(
    "body, headers",
    [
        ("<p>été".encode("latin-1"), ["Content-Type: text/html; charset=ISO-8859-1"]),
        ('<meta charset="cp1252">été'.encode("cp1252"), ["content-type: TEXT/HTML"]),
        ("\ufeffété".encode(), ["Content-Type: text/plain; charset=nonsense"]),
        ("été".encode(), ["Content-Type: text/plain; charset=nonsense"]),
        (
            gzip.compress("été".encode()),
            ["Content-Type: text/plain", "Content-Encoding: gzip"],
        ),
        (
            b"1\r\n\xc3\r\n4;x\r\n\xa9t\xc3\xa9\r\n0\r\n\r\n",
            ["Content-Type: text/plain", "Transfer-Encoding: chunked"],
        ),
        (
            zlib.compress("été".encode()),
            ["Content-Type: text/plain", "Content-Encoding: deflate"],
        ),
        (
            zlib.compress("été".encode(), wbits=-15),
            ["Content-Type: text/plain", "Content-Encoding: deflate"],
        ),
        ("<p>été".encode("utf-16"), ["Content-Type: text/html; charset=ISO-8859-1"]),
    ],
    ids=[
        "header",
        "meta tag",
        "UTF-8 mark",
        "unknown charset",
        "gzip",
        "chunks",
        "deflate",
        "bare",
        "UTF-16 mark",
    ],
)
def test_decodes_http_bodies(body, headers):
    assert parse_page(Message.parse(http(body, *headers))).text == "été"


def test_accepts_raw_or_dechunked_payload_digest_and_reports_crawler_truncation(spark):
    chunked_body = b"2\r\nab\r\n1\r\nc\r\n0\r\n\r\n"
    block = http(chunked_body, "Content-Type: text/plain", "Transfer-Encoding: chunked")
    fields = [
        ("WARC-Payload-Digest", labelled_digest(payload))
        for payload in (b"abc", chunked_body, b"abd")
    ]
    rows = collect_derivatives(
        spark,
        [
            response("a", block, field)
            for field in [*fields, ("WARC-Truncated", "length")]
        ],
    )
    assert {row.n: row.problem for row in rows} == {
        0: None,
        1: None,
        2: "digest mismatch",
        3: "truncated",
    }
    assert rows[-1].source_payload_digest == labelled_digest(b"abc")


def test_verifies_base32_and_hex_digests():
    assert labelled_digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert not is_digest_mismatch(
        "SHA-1:da39a3ee5e6b4b0d3255bfef95601890afd80709", b""
    ) and not is_digest_mismatch("odd:1", b"")
    assert is_digest_mismatch(labelled_digest(b""), b" ")


def test_files_round_trip_with_blank_lines_and_raw_bytes_in_blocks(
    spark, tmp_path, set_conf
):
    set_conf(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
            "spark.sql.files.maxPartitionBytes": "500",
        }
    )
    blocks = [
        b"",
        b"\r\n",
        b"a\r",
        b"\r\n\r\n" * 3,
        b"a\r\n\r\nWARC/1.1\r\n",
        bytes(range(256)),
        b"\r\n\r",
        b"a\r\n",
    ]
    records = [response(i, block) for i, block in enumerate(blocks)]
    write_warc(
        spark.createDataFrame(
            [(record,) for record in [*records, None]], "record binary"
        ),
        str(tmp_path / "out"),
    )
    (tmp_path / "out" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    (tmp_path / "out" / "plain.warc").write_bytes(b"".join(records))
    assert sorted(
        row.record for row in read_warc(spark, str(tmp_path / "out")).collect()
    ) == sorted(records * 3)


def test_file_ending_mid_record_yields_truncated_record(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(response("a", b"whole") + response("b", b"cut off")[:-5])
    )
    rows = build_derivatives(read_warc(spark, str(tmp_path))).collect()
    assert [(row.refers_to, row.problem) for row in rows] == [
        ("<urn:test:a>", None),
        ("<urn:test:b>", "truncated"),
    ]
