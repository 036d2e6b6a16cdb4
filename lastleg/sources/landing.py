"""Readers for raw CSV exports whose headers differ from file to file.

Spark's CSV reader maps columns by position, uses one header for all files and silently repairs malformed quoting.
Exports are therefore read as text, and each line is split and mapped to the declared columns using the header
of its own file. A field must either contain no commas or quotes, or be fully quoted with inner quotes doubled.
Multiline records are not supported. A byte order mark before the header is ignored.

A parsed line is ``well_formed`` if it has as many fields as its header. Its order columns then hold the unquoted
but otherwise unmodified text. For a malformed line, they are all null.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import regexp_replace

from lastleg.functions.text import quote, to_sql_literals
from lastleg.operators.keys import first_per_key
from lastleg.operators.staging import broadcast_if_small
from lastleg.schema import ORDER_COLUMNS, ORDER_FIELDS, OrderField
from lastleg.sources.numbering import (
    first_record_per_file,
    scan_by_file,
    with_file_order,
)
from lastleg.sources.versions import published_folder

# Matches one field and its trailing comma, anchored to the end of the previous match. Possessive quantifiers keep
# matching linear and avoid stack overflows.
_CSV_FIELD_PATTERN = r'\G(?:"([^"]*+(?:""[^"]*+)*+)"|([^,"]*+)),'

# Validating a line costs several times as much as shuffling it. At or below this many splits per core, the largest
# split would become a straggler task, so the lines are repartitioned evenly first.
_SPLITS_PER_CORE_THRESHOLD = 4


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Parse every line of the CSV files at or under ``path``, keeping ``line_text`` and the file order columns.

    Header lines are included, since identifying them requires counting the lines. They never pass validation.
    """
    folder = published_folder(spark, path)
    scan_df = _read_lines(spark.read, folder)
    lines_df = with_file_order(scan_df)
    headers_df = _parse_headers(
        first_record_per_file(scan_by_file(spark, partial(_read_lines, folder=folder))),
        "file",
        "place",
    )
    num_cores = spark.sparkContext.defaultParallelism
    if scan_df.rdd.getNumPartitions() <= _SPLITS_PER_CORE_THRESHOLD * num_cores:
        lines_df = lines_df.repartition(num_cores, "serial")
    return _parse_records(lines_df.join(headers_df, "file"), lines_df.columns)


def list_exports(spark: SparkSession, path: str) -> DataFrame:
    """List the path, length and modification time of each :func:`read_exports` input file, without reading it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(published_folder(spark, path)).select(
        "path", "length", "modificationTime"
    )


def parse_lines(lines_df: DataFrame, headers_df: DataFrame | None = None) -> DataFrame:
    """Parse the data lines of exports stored as a table of ``file_id``, ``line_no`` and ``line_text``."""
    headers_df = file_headers(lines_df) if headers_df is None else headers_df
    return _parse_records(
        lines_df.join(headers_df, "file_id").filter("line_no > header_at"),
        lines_df.columns,
    )


def file_headers(lines_df: DataFrame) -> DataFrame:
    """Parse the first line of each file into one row of header metadata, to be joined to the data lines.

    ``places`` holds the 1-based header position of each order column, or 0 if the column is missing. Both it
    and ``header_width`` are null if the header's quoting is malformed.
    """
    return _parse_headers(
        first_per_key(lines_df, "file_id", ["line_no"]), "file_id", "line_no"
    )


def _parse_headers(
    headers_df: DataFrame, file_column: str, line_column: str
) -> DataFrame:
    positions_sql = f"transform(array({to_sql_literals(ORDER_COLUMNS)}), name -> int(array_position(fields, name)))"
    return broadcast_if_small(
        _with_fields(
            headers_df.withColumn(
                "line_text", regexp_replace("line_text", "^\ufeff", "")
            )
        ).selectExpr(
            file_column,
            f"{line_column} as header_at",
            "array_size(fields) as header_width",
            f"if(fields is null, null, {positions_sql}) as places",
        )
    )


def _read_lines(reader: DataFrameReader, folder: str) -> DataFrame:
    return reader.schema("line_text string").text(folder, recursiveFileLookup=True)


def _parse_records(
    lines_with_headers_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    return (
        _with_fields(lines_with_headers_df)
        .selectExpr(
            "*", "coalesce(array_size(fields) = header_width, false) as well_formed"
        )
        .selectExpr(
            *passthrough_columns,
            "well_formed",
            *(
                _bind_field_sql(index, field)
                for index, field in enumerate(ORDER_FIELDS)
            ),
        )
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array, which is null if the quoting is malformed.

    Lines without quotes skip the field regex. In the rest, each field is unquoted and terminated with a newline,
    which cannot occur within a line. Malformed quoting stops the replacement, leaving no trailing newline.
    """
    unquoted_sql = (
        f"regexp_replace(concat(line_text, ','), r'{_CSV_FIELD_PATTERN}', '$1$2\\n')"
    )
    fields_sql = r"""case
        when unquoted is null then split(line_text, ',')
        when endswith(unquoted, '\n') then split(replace(left(unquoted, length(unquoted) - 1), '""', '"'), '\n')
    end"""
    unquoted_df = lines_df.selectExpr(
        "*", f"""if(contains(line_text, '"'), {unquoted_sql}, null) as unquoted"""
    )
    return unquoted_df.selectExpr(*lines_df.columns, f"{fields_sql} as fields")


def _bind_field_sql(index: int, field: OrderField) -> str:
    value_sql = f"get(fields, places[{index}] - 1)"
    return f"""case
        when not well_formed then null
        when places[{index}] = 0 then {quote(field.if_absent)}
        when {value_sql} != '' then {value_sql}
    end as {field.name}"""
