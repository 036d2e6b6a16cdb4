"""Cast and validate raw order records against the constraints declared in :mod:`lastleg.schema`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lastleg.functions.fields import violated_rule, is_invalid, parse_field
from lastleg.functions.text import blank_to_null, quote
from lastleg.operators.keys import first_per_key, find_duplicate_keys
from lastleg.operators.staging import broadcast_if_small
from lastleg.schema import ORDER_COLUMNS, ORDER_FIELDS, OrderField


def conform_orders(raw_df: DataFrame) -> DataFrame:
    """Convert the order columns to their declared types and canonical values, keeping all rows and other columns.

    Invalid fields are set to null. ``is_valid`` is true if a row has none; otherwise ``problems`` lists them,
    e.g. ``order_date: type, city: not_null``. Order columns missing from ``raw_df`` take their declared defaults.
    """
    passthrough_cols = [name for name in raw_df.columns if name not in ORDER_COLUMNS]
    any_invalid = " or ".join(map(_is_invalid_sql, ORDER_FIELDS))
    error_exprs = ", ".join(
        f"if({_is_invalid_sql(f)}, concat('{f.name}: ', {_violated_rule_sql(f)}), null)"
        for f in ORDER_FIELDS
    )
    return _with_typed_columns(raw_df).selectExpr(
        *passthrough_cols,
        *ORDER_COLUMNS,
        f"not ({any_invalid}) as is_valid",
        f"if({any_invalid}, concat_ws(', ', {error_exprs}), null) as problems",
    )


def constraint_violations(
    raw_df: DataFrame, position_cols: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return one row per invalid field, with the violated ``rule``, the raw value and the raw order ID."""
    violation_exprs = ", ".join(
        f"if({_is_invalid_sql(f)}, struct('{f.name}' as column_name, {_violated_rule_sql(f)} as rule, _raw_{f.name} as raw_value), null)"
        for f in ORDER_FIELDS
    )
    field_results = _with_typed_columns(raw_df).selectExpr(
        *position_cols, "_raw_order_id as order_id", f"inline(array({violation_exprs}))"
    )
    return field_results.filter("rule is not null")


def valid_orders(
    raw_df: DataFrame,
    position_cols: Sequence[str],
    columns: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """Return the typed ``columns`` of the first valid record per order ID, for jobs that discard rejected records."""
    struct_fields = ", ".join(dict.fromkeys(["order_id", *position_cols, *columns]))
    # Use inline to block predicate pushdown: a plain filter would make Spark evaluate each conversion several times.
    valid_df = conform_orders(raw_df).selectExpr(
        f"inline(if(is_valid, array(struct({struct_fields})), null))"
    )
    return first_per_key(valid_df, "order_id", position_cols).selectExpr(*columns)


def with_load_outcome(records: DataFrame, position_cols: Sequence[str]) -> DataFrame:
    """Add an ``outcome`` to each conformed record: ``malformed``, ``invalid``, ``duplicate`` or ``loaded``.

    For each order ID, the first valid record by ``position_cols`` is loaded. Only records parsed from CSV lines can be
    malformed. ``records`` is read twice, so it should be checkpointed. Only duplicate IDs are joined back; if there
    are too many to broadcast, adaptive query execution splits any partition skewed by a placeholder ID.
    """
    duplicate_keys = broadcast_if_small(
        find_duplicate_keys(records.filter("is_valid"), "order_id", position_cols)
    )
    outcome_expr = f"""case
        when {"not well_formed" if "well_formed" in records.columns else "false"} then 'malformed'
        when not is_valid then 'invalid'
        when struct({", ".join(position_cols)}) != first_place then 'duplicate'
        else 'loaded'
    end as outcome"""
    return records.join(duplicate_keys, "order_id", "left").selectExpr(
        *records.columns, outcome_expr
    )


def validate_city_lookup(cities: DataFrame) -> None:
    """Raise ``ValueError`` if the lookup has nulls or duplicate cities. A duplicate would double-count orders."""
    is_valid = expr("count(*) = 1 and count(city, region, tier) = 1 as is_sound")
    if (
        invalid_row := cities.groupBy("city")
        .agg(is_valid)
        .filter("not is_sound")
        .first()
    ):
        raise ValueError(
            f"the city lookup has a repeated or incomplete row for {invalid_row.city!r}"
        )


def _with_typed_columns(raw_df: DataFrame) -> DataFrame:
    """Return each order column in typed, original (``_raw_``) and trimmed (``_text_``) form.

    The typed columns get their final names here. Aliasing them alongside an expression that references them all makes
    Spark's constraint propagation enumerate every combination of old and new names, about a million for 20 columns.
    """
    passthrough_cols = [name for name in raw_df.columns if name not in ORDER_COLUMNS]
    raw_exprs = (
        f"{f.name if f.name in raw_df.columns else quote(f.if_absent)} as _raw_{f.name}"
        for f in ORDER_FIELDS
    )
    return (
        raw_df.selectExpr(*passthrough_cols, *raw_exprs)
        .selectExpr(
            "*",
            *(
                f"{blank_to_null(f'_raw_{name}')} as _text_{name}"
                for name in ORDER_COLUMNS
            ),
        )
        .selectExpr(
            "*",
            *(f"{parse_field(f, f'_text_{f.name}')} as {f.name}" for f in ORDER_FIELDS),
        )
    )


def _is_invalid_sql(field: OrderField) -> str:
    return is_invalid(field, f"_text_{field.name}", field.name)


def _violated_rule_sql(field: OrderField) -> str:
    return violated_rule(field, f"_text_{field.name}")
