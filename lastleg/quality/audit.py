"""Audit of the load outcome of every line in the CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lastleg.operators.shaping import union_tables
from lastleg.operators.staging import checkpoint
from lastleg.quality.validation import conform_orders, with_load_outcome
from lastleg.schema import ORDER_COLUMNS
from lastleg.sources.landing import file_headers, parse_lines


def build_load_audit(lines: DataFrame) -> DataFrame:
    """Return each file's line counts by outcome, loaded order value and number of missing header columns."""
    headers = file_headers(lines)
    position_cols = ["file_id", "line_no"]
    records = conform_orders(parse_lines(lines, headers))
    records = checkpoint(
        records.selectExpr(
            *position_cols, "well_formed", "is_valid", "order_id", "order_value_inr"
        )
    )
    missing_count_expr = f"coalesce(array_size(filter(places, place -> place = 0)), {len(ORDER_COLUMNS)}) as missing"
    return (
        union_tables(
            [
                with_load_outcome(records, position_cols),
                headers.selectExpr("file_id", missing_count_expr),
            ]
        )
        .groupBy("file_id")
        .agg(
            expr("count(outcome) as data_lines"),
            expr("count_if(outcome = 'malformed') as malformed_lines"),
            expr("count_if(outcome = 'invalid') as invalid_records"),
            expr("count_if(outcome = 'duplicate') as duplicate_records"),
            expr("count_if(outcome = 'loaded') as loaded_records"),
            expr(
                "coalesce(sum(order_value_inr) filter (where outcome = 'loaded'), 0) as loaded_value_inr"
            ),
            expr("max(missing) as missing_columns"),
        )
    )
