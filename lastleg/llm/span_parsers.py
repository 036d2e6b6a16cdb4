"""Parsers that expand an anchor match into the full span of the surrounding value.

Each parser takes the text, the anchor's ``start`` and ``end``, and ``min_start``, the position up to which a previous
match of the same type has consumed the text. It returns ``None`` if no value in the expected format is found. Parsers
scan only the text adjacent to the anchor, so the total work is linear in the text length.
"""

import re
from string import ascii_letters, digits
from typing import NamedTuple

STREET_WORDS = (
    "street",
    "st.",
    "avenue",
    "ave",
    "road",
    "rd",
    "lane",
    "drive",
    "boulevard",
    "blvd",
    "marg",
)

_DIGITS = frozenset(digits)
_EMAIL_LOCAL_CHARS = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[({](?i:dot)[\])}] ?)[A-Za-z0-9-]++)+"
)
_IPV4_TAIL = re.compile(r"(?:\.[0-9]++){3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_NUMBER = re.compile(r"[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE_NUMBER = re.compile(r"\(?[0-9][ ().0-9-]{4,24}[0-9](?![0-9])")
_URL_CREDENTIALS = re.compile(r"[^\s/@:]++(?::[^\s/@]*+)?(?=@[A-Za-z0-9\[])")
# The separator allowed between a keyword and its value, as in "Account no.: 12345678".
_KEYWORD_SEPARATOR = re.compile(
    r"\.?(?: (?:number|num|no|nr|id)\b\.?)?(?: is\b)?[ \t:=#\"']{1,6}", re.IGNORECASE
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_ACCOUNT = re.compile(r"[A-Z]{0,4}-?[0-9](?:[ -]?[0-9]){5,19}(?![\w-])")
_SOCIAL_SECURITY = re.compile(r"([0-9]{3})[ -]?([0-9]{2})[ -]?([0-9]{4})(?![0-9])")
_SECRET_ASSIGNMENT = re.compile(r"[\"']? {0,3}[:=] {0,3}[\"']?([^\s\"',;]{8,})")
_STREET_ADDRESS_PREFIX = re.compile(
    r"(?<![\w.+-])[0-9]{1,5}[A-Za-z]?,?(?: (?:[A-Z][\w'.-]*|[0-9]+(?:st|nd|rd|th))){1,4}$"
)
_MAX_STREET_NAME_LENGTH = 80


class SpanMatch(NamedTuple):
    """The span of a value in the expected format, and whether it passed validation."""

    start: int
    end: int
    valid: bool = True


def email(text: str, start: int, end: int, min_start: int) -> SpanMatch | None:
    """Match an email address: a local part before the at sign and a domain of two or more labels after it."""
    span_start = _scan_left(text, start, min_start, _EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(text, end)
    return (
        SpanMatch(span_start, domain.end()) if span_start < start and domain else None
    )


def spelled_email(text: str, start: int, end: int, min_start: int) -> SpanMatch | None:
    """Match an obfuscated email address, such as ``name [at] example [dot] com``."""
    local_end = start - 1 if start > min_start and text[start - 1] == " " else start
    span_start = _scan_left(text, local_end, min_start, _EMAIL_LOCAL_CHARS)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        SpanMatch(span_start, domain.end())
        if span_start < local_end and domain
        else None
    )


def ip_address(text: str, start: int, end: int, min_start: int) -> SpanMatch | None:
    """Match a dotted IPv4 address, valid if no octet exceeds 255."""
    if not (tail := _IPV4_TAIL.match(text, end - 1)):
        return None
    span_start = _scan_left(text, start, min_start, _DIGITS)
    octets = [
        octet.lstrip("0") or "0" for octet in text[span_start : tail.end()].split(".")
    ]
    return SpanMatch(
        span_start,
        tail.end(),
        all(len(octet) <= 3 and int(octet) <= 255 for octet in octets),
    )


def card_number(text: str, start: int, end: int, min_start: int) -> SpanMatch | None:
    """Match digits optionally separated by single spaces or hyphens, valid if 16 to 19 digits pass the Luhn check."""
    if not (match := _GROUPED_DIGITS.match(text, start)):
        return None
    number = _extract_digits(match[0])
    return SpanMatch(
        start, match.end(), 16 <= len(number) <= 19 and _passes_luhn(number)
    )


def international_phone(
    text: str, start: int, end: int, min_start: int
) -> SpanMatch | None:
    """Match a phone number with a leading plus sign, valid if it has 8 to 15 digits."""
    match = _PHONE_NUMBER.match(text, end)
    return match and SpanMatch(
        start, match.end(), 8 <= len(_extract_digits(match[0])) <= 15
    )


def local_phone(text: str, start: int, end: int, min_start: int) -> SpanMatch | None:
    """Match a phone number without a country code after a keyword such as ``tel:``, valid if it has 7 to 15 digits."""
    match = _match_after_keyword(text, start, end, _LOCAL_PHONE_NUMBER)
    return match and SpanMatch(*match.span(), 7 <= len(_extract_digits(match[0])) <= 15)


def url_login(text: str, start: int, end: int, min_start: int) -> SpanMatch | None:
    """Match the username and optional password between a URL's scheme and host."""
    match = _URL_CREDENTIALS.match(text, end)
    return match and SpanMatch(*match.span())


def street_address(text: str, start: int, end: int, min_start: int) -> SpanMatch | None:
    """Match a house number and a capitalised street name followed by a capitalised suffix such as ``Street``."""
    if not text[start + 1].isupper() or text[end : end + 1].isalnum():
        return None
    match = _STREET_ADDRESS_PREFIX.search(
        text, max(min_start, start - _MAX_STREET_NAME_LENGTH), start
    )
    return match and SpanMatch(match.start(), end)


def iban(text: str, start: int, end: int, min_start: int) -> SpanMatch | None:
    """Match an IBAN, taking the longest prefix of complete groups that passes the mod-97 check."""
    if not (match := _match_after_keyword(text, start, end, _IBAN)):
        return None
    groups = match[0].split(" ")
    while len(candidate := "".join(groups)) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in candidate[4:] + candidate[:4]))
            % 97
            == 1
        ):
            return SpanMatch(match.start(), match.start() + len(" ".join(groups)))
        groups.pop()
    return None


def account_number(text: str, start: int, end: int, min_start: int) -> SpanMatch | None:
    """Match 6 to 20 digits with an optional uppercase prefix after a keyword such as ``account no.``."""
    match = _match_after_keyword(text, start, end, _ACCOUNT)
    return match and SpanMatch(*match.span())


def social_security_number(
    text: str, start: int, end: int, min_start: int
) -> SpanMatch | None:
    """Match a nine-digit SSN after a keyword, valid unless its area, group or serial number is never issued."""
    if not (match := _match_after_keyword(text, start, end, _SOCIAL_SECURITY)):
        return None
    area, group, serial = map(int, match.groups())
    return SpanMatch(
        *match.span(), 0 < area < 900 and area != 666 and group > 0 and serial > 0
    )


def secret(text: str, start: int, end: int, min_start: int) -> SpanMatch | None:
    """Match eight or more characters assigned to a key such as ``password``, valid if they mix letters and digits."""
    match = _SECRET_ASSIGNMENT.match(text, end)
    return match and SpanMatch(
        *match.span(1),
        any(map(str.isdigit, match[1])) and any(map(str.isalpha, match[1])),
    )


def _scan_left(
    text: str, position: int, min_start: int, allowed_chars: frozenset[str]
) -> int:
    while position > min_start and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _match_after_keyword(
    text: str, start: int, end: int, value_pattern: re.Pattern
) -> re.Match | None:
    if start and text[start - 1].isalnum():
        return None
    separator = _KEYWORD_SEPARATOR.match(text, end)
    return separator and value_pattern.match(text, separator.end())


def _extract_digits(value: str) -> str:
    return "".join(filter(_DIGITS.__contains__, value))


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0
