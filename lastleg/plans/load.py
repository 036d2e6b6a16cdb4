"""Load a folder of CSV exports into the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.operators.staging import materialize_as_parquet
from lastleg.plans.publish import run_concurrently
from lastleg.quality.validation import (
    validate_city_lookup,
    conform_orders,
    with_load_outcome,
)
from lastleg.sources.landing import read_exports
from lastleg.sources.numbering import (
    FILE_ORDER_COLUMNS,
    compute_line_offsets,
    with_line_numbers,
)
from lastleg.sources.warehouse import Warehouse


def load_orders(
    spark: SparkSession, input_folder: str, cities: DataFrame, location: str
) -> Warehouse:
    """Overwrite the orders, city lookup and quarantine tables at ``location`` from the files in ``input_folder``.

    Every data line is either loaded as an order or quarantined with its file, line number, text and cause.
    Valid records are deduplicated by order id, keeping the first by file name and line number. Each table is
    replaced atomically and depends only on the input, so an interrupted load is safe to rerun.
    """

    def stage_lines() -> DataFrame:
        return materialize_as_parquet(
            conform_orders(read_exports(spark, input_folder)), "lines"
        )

    _, lines_df = run_concurrently(
        spark, [lambda: validate_city_lookup(cities), stage_lines]
    )
    outcomes_df, offsets_df = run_concurrently(
        spark,
        [
            lambda: with_load_outcome(lines_df, FILE_ORDER_COLUMNS),
            lambda: compute_line_offsets(lines_df),
        ],
    )
    warehouse = Warehouse(spark, location)
    write_actions = (
        lambda: warehouse.orders.replace(outcomes_df.filter("outcome = 'loaded'")),
        lambda: warehouse.rejected_lines.replace(
            _build_quarantine_rows(
                outcomes_df.filter("outcome != 'loaded'"), offsets_df
            )
        ),
        lambda: warehouse.cities.replace(cities),
    )
    run_concurrently(spark, write_actions)
    return warehouse


def _build_quarantine_rows(rejected_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their line numbers, excluding each file's header."""
    data_lines_df = with_line_numbers(rejected_df, offsets_df).filter("line_no > 1")
    return data_lines_df.selectExpr(
        "file",
        "line_no",
        "line_text",
        "outcome as cause",
        "if(outcome = 'invalid', problems, null) as problems",
    ).hint("rebalance")
