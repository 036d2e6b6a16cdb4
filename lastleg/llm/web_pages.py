"""Extract decoded text from HTTP responses, along with the title, meta tags and links of HTML pages."""

import codecs
import re
import zlib
from dataclasses import dataclass, field
from html import unescape

from lastleg.llm.warc import Message

# Guards against decompression bombs. Bodies that exceed this size are reported as undecodable.
MAX_DECOMPRESSED_BYTES = 256 * 1024 * 1024

_HTML_TYPES = ("text/html", "application/xhtml+xml")
# A byte order mark (BOM) overrides the declared charset, as it does in browsers.
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE | re.ASCII)
_CHUNK_SIZE = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]{1,8})(?:;[^\r\n]*)?\r\n")
# Matches a comment, declaration or tag. Unclosed markup consumes the rest of the page, which keeps scanning linear.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Closing-tag patterns for non-rendered elements, followed by the block-level elements that start a new line.
_HIDDEN_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("noscript", "script", "style", "template", "title")
}
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption dd div dl dt figcaption footer form h1 h2 h3 h4 h5 h6 header hr li "
    "main nav ol option p pre section table td th tr ul".split()
)


@dataclass
class Page:
    """A page's visible text, with one line per block element, and its metadata."""

    text: str = ""
    title: str | None = None
    language: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_page(response: Message) -> Page | None:
    """Parse a text or HTML response, or return None for other media types. Raises ``ValueError`` if decoding fails."""
    content_type = response.get("content-type") or ""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in _HTML_TYPES and not media_type.startswith("text/"):
        return None
    body = _decompress_body(
        extract_payload(response),
        (response.get("content-encoding") or "identity").lower(),
    )
    text = _decode_text(body, content_type)
    return _parse_html(text) if media_type in _HTML_TYPES else Page(text)


def extract_payload(response: Message) -> bytes:
    """Return the body with its transfer encoding removed. These are the bytes a payload digest covers."""
    is_chunked = "chunked" in (response.get("transfer-encoding") or "").lower()
    return _decode_chunked(response.body) if is_chunked else response.body


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Crawlers often store the decoded body but keep the original header, so a body with no chunks is returned as is.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding == "identity":
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    # Many servers send raw deflate with no zlib header. A valid header specifies method 8 and is a multiple of 31.
    header = int.from_bytes(body[:2])
    is_raw_deflate = encoding == "deflate" and (header >> 8 & 15, header % 31) != (8, 0)
    decompressor = zlib.decompressobj(
        -zlib.MAX_WBITS if is_raw_deflate else zlib.MAX_WBITS | 32
    )
    try:
        decompressed = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
    except zlib.error as error:
        raise ValueError("broken compression") from error
    if decompressor.unconsumed_tail:
        raise ValueError("the body expands too far")
    return decompressed


def _decode_text(body: bytes, content_type: str) -> str:
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return body.removeprefix(bom).decode(encoding, "replace")
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    try:
        return body.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def _parse_html(html: str) -> Page:
    page, lines, position = Page(), [[]], 0
    while markup := _MARKUP.search(html, position):
        lines[-1].append(html[position : markup.start()])
        position, (closing_slash, tag, attributes) = markup.end(), markup.groups("")
        tag = tag.lower()
        if tag in _BLOCK_TAGS:
            lines.append([])
        if closing_slash:
            continue
        if attributes:
            _collect_tag_metadata(page, tag, attributes)
        if tag in _HIDDEN_TAG_END_PATTERNS:
            closing_tag = _HIDDEN_TAG_END_PATTERNS[tag].search(html, position)
            if tag == "title" and page.title is None:
                page.title = _normalize_line(html[position : closing_tag.start()])
            position = closing_tag.start()
    lines[-1].append(html[position:])
    page.text = "\n".join(
        filter(None, map(_normalize_line, filter(None, map("".join, lines))))
    )
    return page


def _collect_tag_metadata(page: Page, tag: str, attribute_text: str) -> None:
    attributes = {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(attribute_text)
    }
    if tag == "meta":
        page.metas.append(attributes)
    elif tag == "html":
        page.language = attributes.get("lang")
    elif url := attributes.get("href") or attributes.get("src"):
        page.links.append({"element": tag, "url": url})


def _normalize_line(content: str) -> str:
    text = unescape(content)
    # Fast path: most text has no whitespace other than single spaces, and splitting it would dominate the runtime.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )
