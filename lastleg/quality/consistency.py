"""Consistency checks for stored orders whose individually valid fields conflict with each other or the calendar."""

from pyspark.sql import DataFrame

from lastleg.functions.measures import IS_CANCELLED, IS_DELIVERED
from lastleg.functions.text import quote
from lastleg.functions.times import is_clock_time
from lastleg.operators.joins import with_festival_flag

_HAS_REASON = "coalesce(cancellation_reason, '') != ''"
_CITY_CODE = "upper(left(city, 3))"
_HAS_PARTNER_CODE = (
    f"startswith(delivery_person_id, {_CITY_CODE})"
    rf" and substr(delivery_person_id, length({_CITY_CODE}) + 1) rlike r'^RES[0-9]{{2,}}DEL[0-9]{{2,}}\z'"
)

# Maps each check name to the SQL predicate that is true when an order fails it.
CONSISTENCY_CHECKS = {
    "delivered_without_time": f"{IS_DELIVERED} and delivery_time_min is null",
    "delivered_with_reason": f"{IS_DELIVERED} and {_HAS_REASON}",
    "cancelled_with_time": f"{IS_CANCELLED} and delivery_time_min is not null",
    "cancelled_without_reason": f"{IS_CANCELLED} and not {_HAS_REASON}",
    "invalid_order_time": f"not {is_clock_time('order_time')}",
    "partner_code_mismatch": f"not ({_HAS_PARTNER_CODE})",
}


def find_failed_checks(orders: DataFrame) -> DataFrame:
    """Return one row per order and failed check in :data:`CONSISTENCY_CHECKS`."""
    failure_exprs = ", ".join(
        f"if({condition}, {quote(name)}, null)"
        for name, condition in CONSISTENCY_CHECKS.items()
    )
    check_results = orders.selectExpr(
        "order_id", f"explode(array({failure_exprs})) as check_name"
    )
    return check_results.filter("check_name is not null")


def flag_festival_days(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare each order's festival flag with the calendar's flag for the order date."""
    calendar_flag_expr = "if(is_festival, 'Yes', 'No')"
    return with_festival_flag(orders, calendar).selectExpr(
        "order_id",
        "order_date",
        "festival",
        f"{calendar_flag_expr} as calendar_festival",
        f"festival = {calendar_flag_expr} as flag_agrees",
    )
