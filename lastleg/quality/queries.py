"""Entry points that run the data quality checks against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.operators.shaping import normalize_numeric_types
from lastleg.quality import audit, consistency, drift, feed, profiles, validation
from lastleg.sources.inputs import read_cities, read_orders, read_table
from lastleg.sources.landing import parse_lines


def parse_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of all CSV exports into raw fields with a common schema."""
    return parse_lines(read_table(spark, data_dir, "order_csv_lines")).drop("line_text")


def load_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded lines and the rejected lines by reason for each CSV export."""
    return normalize_numeric_types(
        audit.build_load_audit(read_table(spark, data_dir, "order_csv_lines"))
    )


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw extract to the declared types and flag each record as valid or invalid."""
    return validation.conform_orders(read_table(spark, data_dir, "order_extract")).drop(
        "problems"
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field in the raw extract that violates a schema constraint."""
    return validation.constraint_violations(
        read_table(spark, data_dir, "order_extract")
    )


def duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order IDs in the raw extract and whether their records conflict."""
    return profiles.profile_duplicate_keys(read_table(spark, data_dir, "order_extract"))


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw extract."""
    return profiles.column_profile(read_table(spark, data_dir, "order_extract"))


def export_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between the raw extract's valid orders and the stored orders."""
    new_orders = validation.valid_orders(
        read_table(spark, data_dir, "order_extract"), ["row_id"], drift.COMPARED_COLUMNS
    )
    return drift.column_drift(read_orders(spark, data_dir), new_orders)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of the categorical columns, for populating filters and finding inconsistent spellings."""
    return normalize_numeric_types(profiles.value_counts(read_orders(spark, data_dir)))


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report city lookup coverage, including unmatched orders and unused lookup rows."""
    return normalize_numeric_types(
        profiles.city_coverage(
            read_orders(spark, data_dir), read_cities(spark, data_dir)
        )
    )


def order_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consistency checks that each stored order fails."""
    return consistency.find_failed_checks(read_orders(spark, data_dir))


def flag_festival_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each order's festival flag against the calendar."""
    calendar = read_table(spark, data_dir, "festival_calendar")
    return consistency.flag_festival_days(read_orders(spark, data_dir), calendar)


def reconcile_feed_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the order feed against the stored orders."""
    return normalize_numeric_types(
        feed.reconcile(
            read_table(spark, data_dir, "order_feed"), read_orders(spark, data_dir)
        )
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders and revenue recorded after their week or month closed."""
    return normalize_numeric_types(
        feed.late_arrivals(read_table(spark, data_dir, "order_feed"))
    )
