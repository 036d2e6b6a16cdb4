"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over a text finds the anchors: at-signs, plus signs, digits, URL schemes and context
keywords. A parser from :mod:`lastleg.llm.span_parsers` expands each anchor to the boundaries of a value and validates
it. Text without anchors needs no further scanning. Documents are processed independently, so there is no shuffle.
"""

from collections import defaultdict
from functools import cache
from string import digits

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lastleg.llm import span_parsers as parsers
from lastleg.llm.tasks import apply_text_udf

# Maps each PII kind, in reporting order, to its parser and lowercase anchors.
PII_KINDS = {
    "email": (parsers.email, ["@"]),
    "ip": (parsers.ip_address, [f"{digit}." for digit in digits]),
    "card": (parsers.card_number, list(digits)),
    "phone": (parsers.international_phone, ["+"]),
    "spelled_email": (parsers.spelled_email, ["[at]", "(at)", "{at}"]),
    "local_phone": (
        parsers.local_phone,
        ["tel", "telephone", "phone", "mobile", "fax", "sms"],
    ),
    "url_login": (
        parsers.url_login,
        ["http://", "https://", "ftp://", "ssh://", "mysql://", "postgresql://"],
    ),
    "street_address": (
        parsers.street_address,
        [f" {word}" for word in parsers.STREET_WORDS],
    ),
    "iban": (parsers.iban, ["iban", "account", "konto", "compte", "cuenta"]),
    "account": (
        parsers.account_number,
        ["account", "acct", "a/c", "konto", "compte", "cuenta", "passport"],
    ),
    "ssn": (parsers.social_security_number, ["ssn", "social security"]),
    "secret": (
        parsers.secret,
        ["password", "passwd", "secret", "token", "api_key", "api-key", "apikey"],
    ),
}

_KIND_ORDER = {kind: index for index, kind in enumerate(PII_KINDS)}
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` of each PII match, in :data:`PII_KINDS` order, then by start.

    Offsets are in code points, and the end is exclusive. Spans of the same kind never overlap, but spans of different
    kinds may. Null or empty text has no spans. Each row is scanned independently and in full. Other columns are
    preserved, and an existing ``spans`` column is replaced.
    """
    spans = apply_text_udf(
        documents.sparkSession,
        lambda texts: pa.array(map(find_spans, texts.to_pylist()), _SPANS_TYPE),
        "array<struct<kind: string, start: bigint, end: bigint>>",
    )
    return documents.withColumn("spans", spans)


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, merging overlapping spans. Null stays null."""
    redacted = apply_text_udf(
        documents.sparkSession,
        lambda texts: pa.array(map(_redact, texts.to_pylist())),
        "string",
    )
    return documents.withColumn("text", when(col("text").isNotNull(), redacted))


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the PII spans in a text. A value that fails validation is skipped, and its substrings are not retried."""
    cursors = dict.fromkeys(PII_KINDS, 0)
    spans = []
    # bytes.lower() only changes ASCII letters, so offsets are preserved.
    for last_index, (length, kinds) in _build_anchor_automaton().iter(
        text.encode().lower().decode()
    ):
        start = last_index + 1 - length
        for kind, parser in kinds:
            if start >= cursors[kind] and (
                candidate := parser(text, start, last_index + 1, cursors[kind])
            ):
                cursors[kind] = candidate.end
                if candidate.valid:
                    spans.append((kind, candidate.start, candidate.end))
    return sorted(spans, key=lambda span: (_KIND_ORDER[span[0]], span[1]))


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    kinds_by_anchor = defaultdict(list)
    for kind, (parser, anchors) in PII_KINDS.items():
        for anchor in anchors:
            kinds_by_anchor[anchor].append((kind, parser))
    automaton = ahocorasick.Automaton()
    for anchor, kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton


def _redact(text: str) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(
        find_spans(text), key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
