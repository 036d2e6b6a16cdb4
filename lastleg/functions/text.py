"""SQL string helpers: quoting, blank handling, ASCII lowercasing, category lookups and display formatting."""

import string
from collections.abc import Iterable, Mapping

# Spark substitutes ${name} in SQL text even inside literals, so the dollar sign needs escaping too.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})

_DISPLAY_FORMATS = {
    "count": "string({value})",
    "money": "format_number(round({value}, 0), 0)",
    "percent": "concat(cast({value} as decimal(20,2)), '%')",
    "minutes": "string(cast({value} as decimal(20,1)))",
}


def quote(value: str | None) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    if value is None:
        return "cast(null as string)"
    return f"'{value.translate(_ESCAPES)}'"


def to_sql_literals(values: Iterable[str]) -> str:
    """Return ``values`` as a comma-separated list of SQL string literals."""
    return ", ".join(map(quote, values))


def blank_to_null(text: str) -> str:
    """Return SQL that trims ``text`` and converts an empty result to null."""
    return f"nullif(trim({text}), '')"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases only A-Z in ``text``. ``lower`` would also convert non-ASCII letters."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def map_category(
    column: str, mapping: Mapping[str, float], otherwise: str = "null"
) -> str:
    """Return SQL that maps a category to its exact decimal value in ``mapping``, defaulting to ``otherwise``."""
    when_clauses = " ".join(
        f"when {quote(value)} then {amount}BD" for value, amount in mapping.items()
    )
    return (
        f"case {column} {when_clauses} else {otherwise} end" if mapping else otherwise
    )


def category_position(column: str, values: Iterable[str]) -> str:
    """Return SQL for a category's 1-based position in ``values`` (e.g. Low to Jam), or null if it is not listed."""
    when_clauses = " ".join(
        f"when {quote(value)} then {position}"
        for position, value in enumerate(values, start=1)
    )
    return f"case {column} {when_clauses} end"


def format_display_value(value: str, format_type: str) -> str:
    """Return SQL that formats ``value`` for a dashboard as ``count``, ``money``, ``percent`` or ``minutes``."""
    return _DISPLAY_FORMATS[format_type].format(value=value)
