"""Parsing and validation of raw order fields.

The public functions return SQL over the expression ``text``, which must already be trimmed, with blanks set to null.
"""

from lastleg.functions.text import ascii_lower, quote, to_sql_literals
from lastleg.functions.times import is_clock_time
from lastleg.schema import OrderField

# Casts alone are too permissive: they accept values such as 1e3, NaN or a date with a trailing time.
_NUMBER_PATTERN = r"r'^[+-]?[0-9]+(\.[0-9]+)?\z'"
_DATE_PATTERN = r"r'^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z'"


def parse_field(field: OrderField, text: str) -> str:
    """Return SQL that parses ``text`` to the field's type and canonical spelling, or null if blank or invalid."""
    if field.maximum is not None:
        # Indexing into the allowed values checks both bounds while parsing the text only once.
        allowed_values = (
            f"cast(sequence(0, {field.maximum}) as array<{field.sql_type}>)"
        )
        return f"if({text} rlike {_NUMBER_PATTERN}, get({allowed_values}, int(try_cast({text} as decimal(9,0)))), null)"
    if _is_numeric(field):
        return f"if({text} rlike {_NUMBER_PATTERN}, try_cast({text} as {field.sql_type}), null)"
    if field.sql_type == "date":
        return f"if({text} rlike {_DATE_PATTERN}, try_cast({text} as date), null)"
    if field.is_clock_time:
        return f"if({is_clock_time(text)}, lpad({text}, 8, '0'), null)"

    fallback = (
        "null"
        if field.listed_only
        else f"if(length({text}) <= {field.max_length}, {text}, null)"
    )
    if not field.listed:
        return fallback
    map_entries = ", ".join(
        f"{quote(value.lower())}, {quote(value)}" for value in field.listed
    )
    normalized = (
        f"coalesce(try_element_at(map({map_entries}), {ascii_lower(text)}), {fallback})"
    )
    return f"if({text} in ({to_sql_literals(field.listed)}), {text}, {normalized})"


def is_invalid(field: OrderField, text: str, value: str) -> str:
    """Return a SQL predicate that is true if the field fails validation, given ``value`` from :func:`parse_field`."""
    return (
        f"{value} is null"
        if field.required
        else f"({value} is null and {text} is not null)"
    )


def violated_rule(field: OrderField, text: str) -> str:
    """Return SQL for the name of the violated validation rule, assuming :func:`is_invalid` is true."""
    if _is_numeric(field):
        rule = f"if({text} rlike {_NUMBER_PATTERN}, 'range', 'type')"
    elif field.sql_type == "date" or field.is_clock_time:
        rule = "'type'"
    else:
        rule = "'enum'" if field.listed_only else "'length'"
    return f"if({text} is null, 'not_null', {rule})" if field.required else rule


def _is_numeric(field: OrderField) -> bool:
    return field.sql_type.startswith(("smallint", "decimal"))
