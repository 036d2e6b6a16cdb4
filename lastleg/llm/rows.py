"""Helpers for passing entire rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64


def document_key() -> Column:
    """Return a key that identifies documents and sorts them by ``doc_id`` (nulls last), then by text hash.

    Rows with the same id and text are duplicates of one document.
    """
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(col("text").cast("string")).alias("text_hash"),
    )


def wrap_rows(documents: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct so that the added ``columns`` cannot collide with the input columns."""
    return documents.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def select_one_row_per_key(
    documents: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one row of ``documents`` for each value in the ``key`` column of ``keys_df``."""
    matched_df = wrap_rows(documents, key=key).join(keys_df, "key", "left_semi")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        matched_df.withColumn("place", row_number).filter("place = 1").select("row.*")
    )
