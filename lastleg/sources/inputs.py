"""Readers for the input tables, each stored as ``<table_name>.parquet`` and read with its declared schema."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.functions.text import quote
from lastleg.schema import TABLE_SCHEMAS

# Default delivery network as (city, region, tier), where tier 1 is a metro and tier 2 a large city.
DEFAULT_CITIES = (
    ("Bengaluru", "South", 1),
    ("Chennai", "South", 1),
    ("Hyderabad", "South", 1),
    ("Mumbai", "West", 1),
    ("Pune", "West", 2),
    ("Delhi", "North", 1),
    ("Kolkata", "East", 1),
)


def read_files(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or folder with the schema of ``table_name``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``table_name`` from ``data_dir``."""
    return read_files(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders table."""
    return read_table(spark, data_dir, "delivery_orders")


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps each city to its region and tier."""
    return read_table(spark, data_dir, "city_dim")


def default_cities(spark: SparkSession) -> DataFrame:
    """Return the default city lookup table, for jobs that are not given one."""
    values_sql = ", ".join(
        f"({quote(city)}, {quote(region)}, {tier}S)"
        for city, region, tier in DEFAULT_CITIES
    )
    return spark.sql(
        f"select * from values {values_sql} as city_dim(city, region, tier)"
    )


def stream_files(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path``, oldest first, with the schema of ``table_name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = 1000,
) -> DataFrame:
    """Read ``table_name`` as a stream. Bounded micro-batches limit the work lost on failure."""
    # The file source accepts a single file only through a glob pattern.
    return stream_files(
        spark, f"{data_dir}/{{{table_name}.parquet}}", table_name, files_per_batch
    )
