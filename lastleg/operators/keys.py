"""Deduplication, semi joins and anti joins by key or row position.

Deduplication uses aggregations instead of windows: each task partially aggregates its rows before the shuffle, so
a hot key, such as a placeholder id on a third of the table, costs no more than any other key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from lastleg.operators.staging import broadcast_if_small

_WORD_BITS = 64
_BLOCK_WORDS = 256


def first_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row by the ``order`` columns."""
    return _deduplicate_by_key(rows, key, order, "min_by")


def last_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the last row by the ``order`` columns."""
    return _deduplicate_by_key(rows, key, order, "max_by")


def find_duplicate_keys(
    rows: DataFrame, key: str, position_cols: Sequence[str]
) -> DataFrame:
    """Return the duplicated keys, each with ``first_place``: its minimum ``position_cols``, as a struct."""
    first_position = F.min(struct(*position_cols)).alias("first_place")
    return (
        rows.groupBy(key)
        .agg(first_position, expr("count(*) as copies"))
        .filter("copies > 1")
        .drop("copies")
    )


def semi_join_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large ``df`` whose key is in ``keys_df``, avoiding a shuffle if ``keys_df`` is small.

    Keys in ``keys_df`` should be unique, to avoid skew if the join falls back to a shuffle.
    """
    return df.join(broadcast_if_small(keys_df.select(key)), key, "left_semi")


def anti_join_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``keys_df``; the complement of :func:`semi_join_by_key`."""
    return df.join(broadcast_if_small(keys_df.select(key)), key, "left_anti")


def anti_join_by_position(df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``file`` and ``row_index`` are not in ``positions_df``, dropping both columns.

    Positions are joined as a bitmap with one bit per row. It can be broadcast, which avoids shuffling ``df``, even
    when the equivalent keys would be far too large for :func:`anti_join_by_key` to broadcast.
    """
    return _filter_by_position_bitmap(df, positions_df, listed=False)


def semi_join_by_position(df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return the rows whose position is in ``positions_df``; the complement of :func:`anti_join_by_position`."""
    return _filter_by_position_bitmap(df, positions_df, listed=True)


def _filter_by_position_bitmap(
    df: DataFrame, positions_df: DataFrame, listed: bool
) -> DataFrame:
    block_index = expr(f"row_index div {_WORD_BITS * _BLOCK_WORDS} as _block")
    word_index = f"int(row_index div {_WORD_BITS} % {_BLOCK_WORDS})"
    bit_index = f"int(row_index % {_WORD_BITS})"
    dense_bitmap = f"transform(sequence(0, {_BLOCK_WORDS - 1}), word -> coalesce(try_element_at(words, word), 0L))"
    bitmaps_df = (
        positions_df.filter("row_index is not null")
        .groupBy("file", block_index, expr(f"{word_index} as word"))
        .agg(expr(f"bit_or(shiftleft(1L, {bit_index})) as bits"))
        .groupBy("file", "_block")
        .agg(expr("map_from_entries(collect_list(struct(word, bits))) as words"))
        .selectExpr("file", "_block", f"{dense_bitmap} as _marks")
    )
    return (
        df.select("*", block_index)
        .join(broadcast_if_small(bitmaps_df), ["file", "_block"], "left")
        .filter(
            f"coalesce(getbit(_marks[{word_index}], {bit_index}), 0) = {int(listed)}"
        )
        .drop("file", "row_index", "_block", "_marks")
    )


def _deduplicate_by_key(
    rows: DataFrame, key: str, order: Sequence[str], agg_func: str
) -> DataFrame:
    non_key_cols = ", ".join(name for name in rows.columns if name != key)
    deduplicated_df = rows.groupBy(key).agg(
        expr(
            f"{agg_func}(struct({non_key_cols}), struct({', '.join(order)})) as _picked"
        )
    )
    return deduplicated_df.selectExpr(
        *(name if name == key else f"_picked.{name}" for name in rows.columns)
    )
