"""A shallow decision tree over order features, exported as human-readable rules and SQL predicates.

The tree is grown level by level. A single scan aggregates the orders of every active branch by feature and value,
the best split per branch is selected from those counts, and only the selected splits are collected. Unlike MLlib's
trees it needs no feature encoding, handles nulls natively and limits the number of values in a categorical split.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, expr, row_number

from lastleg.functions.measures import IS_CANCELLED, cancellation_rate
from lastleg.functions.numbers import percent, decimal_product, ratio
from lastleg.functions.text import to_sql_literals
from lastleg.functions.times import hour_of_day, iso_weekday
from lastleg.operators.totals import segment_totals, totals

CATEGORICAL_FEATURES = (
    "city",
    "road_traffic_density",
    "weather_conditions",
    "festival",
    "type_of_order",
    "type_of_vehicle",
    "payment_type",
)

# Bin width per numeric feature; bin edges are the candidate thresholds. The last two features are derived columns.
NUMERIC_BIN_WIDTHS = {
    "multiple_deliveries": 1,
    "vehicle_condition": 1,
    "delivery_person_age": 5,
    "delivery_person_rating": 0.5,
    "distance_km": 1,
    "order_value_inr": 100,
    "order_hour": 1,
    "weekday": 1,
}

_FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_BIN_WIDTHS)
_MAX_LISTED_VALUES = 4

# Minimum chi-square statistic for a split, corresponding to a p-value of about 1e-5.
_MIN_CHI_SQUARE = 20


class Condition(NamedTuple):
    """A Spark SQL predicate on an order and its human-readable description."""

    sql: str
    words: str


@dataclass(frozen=True)
class Rule:
    """Conditions that select a segment of orders, with its training counts. Every order matches exactly one rule."""

    conditions: tuple[Condition, ...]
    orders: int
    cancelled: int

    @property
    def predicate(self) -> str:
        """The rule as a Spark SQL filter."""
        return " and ".join(condition.sql for condition in self.conditions) or "true"

    @property
    def words(self) -> str:
        """A human-readable description of the rule. Nulls never match a value list or reach a threshold."""
        return (
            "; ".join(condition.words for condition in self.conditions) or "any order"
        )


def learn_rules(
    orders: DataFrame, max_rules: int = 8, depth: int = 4, min_orders: int = 100
) -> list[Rule]:
    """Learn rules with up to ``depth`` conditions and at least ``min_orders`` orders each, highest risk first."""
    leaves, frontier = [], [
        Rule((), *totals(orders).select("total_orders", "cancelled_orders").first())
    ]
    for _ in range(depth):
        max_splits = max_rules - len(leaves) - len(frontier)
        if not (frontier and max_splits):
            break
        top_splits = (
            _find_best_splits(orders, frontier, min_orders)
            .orderBy(desc("chi_square"), "branch")
            .take(max_splits)
        )
        splits = {split.branch: split for split in top_splits}
        leaves += [rule for branch, rule in enumerate(frontier) if branch not in splits]
        frontier = [
            child
            for branch, split in splits.items()
            for child in _split_rule(frontier[branch], split)
        ]
    return sorted(
        leaves + frontier,
        key=lambda rule: (-rule.cancelled / max(rule.orders, 1), rule.predicate),
    )


def rule_report(
    spark: SparkSession, rules: Sequence[Rule], holdout: DataFrame | None = None
) -> DataFrame:
    """Report each rule's training cancellation rate and lift, plus its rate on ``holdout`` orders if provided."""
    columns = ("position", "rule", "sql_filter", "total_orders", "cancelled_orders")
    rows = [
        (rank, rule.words, rule.predicate, rule.orders, rule.cancelled)
        for rank, rule in enumerate(rules, 1)
    ]
    observed = decimal_product(
        "cancelled_orders", str(sum(rule.orders for rule in rules))
    )
    expected = decimal_product(
        "total_orders", str(sum(rule.cancelled for rule in rules))
    )
    report = spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows))))).select(
        "position",
        "rule",
        "total_orders",
        "cancelled_orders",
        cancellation_rate(),
        ratio(observed, expected, 2).alias("lift"),
        "sql_filter",
    )
    if holdout is not None:
        holdout_metrics = totals(assign_rules(holdout, rules), "branch").select(
            expr("branch + 1 as position"),
            expr("total_orders as holdout_orders"),
            percent("cancelled_orders", "total_orders", 2).alias("holdout_rate_pct"),
        )
        report = report.join(holdout_metrics, "position", "left").fillna(
            {"holdout_orders": 0}
        )
    return report.orderBy("position")


def assign_rules(orders: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the derived features and ``branch``, the index of the matching rule (null if none matches)."""
    when_clauses = " ".join(
        f"when {rule.predicate} then {branch}" for branch, rule in enumerate(rules)
    )
    features_df = orders.withColumns(
        {"order_hour": hour_of_day(), "weekday": iso_weekday()}
    )
    return features_df.withColumn("branch", expr(f"case {when_clauses} end"))


def _value_counts(orders: DataFrame, branches: Sequence[Rule]) -> DataFrame:
    """Count orders per branch, feature and value (bin, if numeric), adding the branch's ``size`` and ``rate``."""
    binned_df = assign_rules(orders, branches).selectExpr(
        "branch",
        *CATEGORICAL_FEATURES,
        *(
            f"floor(double({name}) / {bin_width}) as {name}"
            for name, bin_width in NUMERIC_BIN_WIDTHS.items()
        ),
        "1 as total_orders",
        f"int({IS_CANCELLED}) as cancelled_orders",
    )
    branch_window = Window.partitionBy("branch")
    return (
        segment_totals(binned_df, _FEATURES, by=["branch"])
        .filter("branch is not null")
        .withColumns(
            {
                "steps": expr(
                    f"if(dimension in ({to_sql_literals(NUMERIC_BIN_WIDTHS)}), try_cast(segment_value as int), null)"
                ),
                "size": F.sum("total_orders").over(branch_window) / len(_FEATURES),
                "rate": F.sum("cancelled_orders").over(branch_window)
                / F.sum("total_orders").over(branch_window),
            }
        )
    )


def _find_best_splits(
    orders: DataFrame, branches: Sequence[Rule], min_orders: int
) -> DataFrame:
    """Return each branch's best split, if any: a numeric lower bound or a feature's highest-risk categories."""
    cumulative_window = Window.partitionBy("branch", "dimension").orderBy(
        desc("steps"), expr("cancelled_orders / total_orders").desc(), "segment_value"
    )
    chi_square = "try_divide(pow(cancelled - rate * orders, 2), rate * (1 - rate) * orders * (1 - orders / size))"
    rank_window = Window.partitionBy("branch").orderBy(
        desc("chi_square"), "dimension", "orders"
    )
    return (
        _value_counts(orders, branches)
        .filter(
            f"segment_value is not null and (steps is not null or total_orders >= {min_orders})"
        )
        .withColumns(
            {
                "orders": F.sum("total_orders").over(cumulative_window),
                "cancelled": F.sum("cancelled_orders").over(cumulative_window),
                "listed": collect_list("segment_value").over(
                    cumulative_window.rowsBetween(-_MAX_LISTED_VALUES, 0)
                ),
            }
        )
        .withColumn("chi_square", expr(chi_square))
        .filter(f"steps is not null or array_size(listed) <= {_MAX_LISTED_VALUES}")
        .filter(
            f"least(orders, size - orders) >= {min_orders} and chi_square >= {_MIN_CHI_SQUARE}"
        )
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
    )


def _split_rule(parent: Rule, split: Row) -> tuple[Rule, Rule]:
    feature = split.dimension
    if feature in NUMERIC_BIN_WIDTHS:
        threshold = split.steps * NUMERIC_BIN_WIDTHS[feature]
        sql = f"{feature} >= {threshold}"
        description = f"at least {threshold}"
    else:
        sql = f"{feature} in ({to_sql_literals(split.listed)})"
        description = " or ".join(f'"{value}"' for value in split.listed)
    condition = Condition(sql, f"{feature} is {description}")
    negation = Condition(f"({sql}) is not true", f"{feature} is not {description}")
    return (
        Rule((*parent.conditions, condition), split.orders, split.cancelled),
        Rule(
            (*parent.conditions, negation),
            parent.orders - split.orders,
            parent.cancelled - split.cancelled,
        ),
    )
