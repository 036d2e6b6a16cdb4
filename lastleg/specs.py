"""Reference SQL, in DuckDB's dialect, that specifies the expected result of each query.

Each package keeps its specs in its ``sql`` folder. They share no logic with the Spark code, so the tests use them
as an independent oracle. A file can include another with ``${package/name}``.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)/(\w+)\}")


def load_sql_spec(package: str, name: str) -> str:
    """Load the SQL spec ``name`` from a package such as ``reports``, with its includes expanded."""
    return expand_includes(
        (files(__package__) / package / "sql" / f"{name}.sql").read_text("utf-8")
    )


def expand_includes(sql: str) -> str:
    """Replace every ``${package/name}`` in ``sql`` with the referenced spec."""
    return _INCLUDE_PATTERN.sub(lambda match: load_sql_spec(*match.groups()), sql)
