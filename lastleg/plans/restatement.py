"""Published monthly metrics by city, restated when orders are corrected."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.functions.measures import MEASURED_COLUMNS
from lastleg.operators.keys import anti_join_by_key
from lastleg.operators.staging import checkpoint, checkpoint_measured
from lastleg.operators.totals import totals
from lastleg.plans.maintenance import get_latest_changes
from lastleg.sources.stored import StoredTable

_GROUP_KEYS = ["month", "city"]
_REQUIRED_COLUMNS = ("order_id", "order_date", "city", *MEASURED_COLUMNS)

# Maps each stored metric to the template for its before/after column names in a restatement.
_METRIC_NAME_TEMPLATES = {
    "total_orders": "orders_{}",
    "cancelled_orders": "cancelled_{}",
    "revenue_inr": "revenue_{}_inr",
}


class MonthlyMetrics:
    """Orders, cancellations and revenue per month and city, stored at ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = StoredTable(spark, location, partition_by="month")

    def read(self) -> DataFrame:
        """Return the most recently published or restated metrics."""
        return self._table.read()

    def publish(self, orders: DataFrame) -> None:
        """Aggregate ``orders`` and overwrite the stored metrics."""
        self._table.replace(
            totals(orders, *_GROUP_KEYS).selectExpr(
                *_GROUP_KEYS, *_METRIC_NAME_TEMPLATES
            )
        )

    def restate(self, orders: DataFrame, changes: DataFrame) -> DataFrame:
        """Recompute the metrics from ``orders`` with ``changes`` applied, and return the groups that changed.

        Only month partitions with changed metrics are overwritten. Metrics are fully recomputed rather than
        incremented, so the operation is idempotent and the changes may already have been merged into ``orders``.
        """
        before = _alias_metrics(self.read(), "before")
        after = _alias_metrics(
            totals(_apply_changes(orders, changes), *_GROUP_KEYS), "after"
        )
        column_pairs = [
            (template.format("before"), template.format("after"))
            for template in _METRIC_NAME_TEMPLATES.values()
        ]
        has_changed = " or ".join(f"{old} != {new}" for old, new in column_pairs)
        comparison, stats = checkpoint_measured(
            before.join(after, _GROUP_KEYS, "full").selectExpr(
                *_GROUP_KEYS,
                *(
                    f"coalesce({name}, 0) as {name}"
                    for pair in column_pairs
                    for name in pair
                ),
            ),
            months=f"collect_set(if({has_changed}, month, null))",
        )
        if changed_months := stats["months"]:
            restated_exprs = (
                f"{template.format('after')} as {metric}"
                for metric, template in _METRIC_NAME_TEMPLATES.items()
            )
            rows_to_write = comparison.filter(
                comparison.month.isin(changed_months)
            ).filter("orders_after > 0")
            self._table.replace(
                rows_to_write.selectExpr(*_GROUP_KEYS, *restated_exprs),
                partitions=changed_months,
            )
        return comparison.filter(has_changed)


def _alias_metrics(metrics: DataFrame, label: str) -> DataFrame:
    return metrics.selectExpr(
        *_GROUP_KEYS,
        *(
            f"{metric} as {template.format(label)}"
            for metric, template in _METRIC_NAME_TEMPLATES.items()
        ),
    )


def _apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    latest_changes = checkpoint(get_latest_changes(changes, _REQUIRED_COLUMNS))
    unchanged_orders = anti_join_by_key(orders, latest_changes, "order_id")
    return unchanged_orders.selectExpr(*_REQUIRED_COLUMNS).union(
        latest_changes.filter("not is_deleted").selectExpr(*_REQUIRED_COLUMNS)
    )
