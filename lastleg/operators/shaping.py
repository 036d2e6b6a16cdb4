"""Unions and type normalization that bring results into their output schema."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, IntegralType, StructField

from lastleg.functions.text import quote


class ReportSpec(NamedTuple):
    """A report with the names of its key columns (at most two), main metric column and order count column."""

    table: DataFrame
    keys: Sequence[str]
    figure: str
    orders: str = "total_orders"


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_reports(specs: Mapping[str, ReportSpec]) -> DataFrame:
    """Union reports into one long-format table of ``report``, ``key_1``, ``key_2``, ``orders`` and ``figure``."""
    return union_tables(
        df.selectExpr(
            f"{quote(report_name)} as report",
            *(
                f"string({key}) as key_{index}"
                for index, key in zip((1, 2), [*keys, "null", "null"])
            ),
            f"bigint({orders_col}) as orders",
            f"double({metric_col}) as figure",
        )
        for report_name, (df, keys, metric_col, orders_col) in specs.items()
    )


def normalize_numeric_types(report: DataFrame) -> DataFrame:
    """Cast a final report's decimals to ``double`` and integers to ``bigint``, for charting and BI tools."""
    return report.selectExpr(*map(_normalize_numeric_sql, report.schema))


def _normalize_numeric_sql(field: StructField) -> str:
    if isinstance(field.dataType, DecimalType):
        return f"double({field.name}) as {field.name}"
    if isinstance(field.dataType, IntegralType):
        return f"bigint({field.name}) as {field.name}"
    return field.name
