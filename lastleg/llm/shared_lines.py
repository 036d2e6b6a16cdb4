"""Line deduplication by pairwise alignment.

Overlapping documents are found by shared line hashes, each pair is aligned with patience diff, and the aligned blocks
are removed from the later document. Every document containing a line is paired with the first document containing it.
The same applies to block prefixes: the shortest runs of lines that are long enough to form a block. Every block starts
with such a prefix, so it is detected regardless of where its individual lines first appeared. The number of pairs is
linear in the number of documents sharing a passage, and the first of them always keeps the content that is new in it.
Only hashes are shuffled until the texts are rewritten.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    col,
    expr,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from lastleg.llm.patience import find_common_blocks
from lastleg.llm.rows import document_key, wrap_rows
from lastleg.llm.tasks import add_library_to_worker_path, checkpoint_rows


@dataclass(frozen=True)
class OverlapRules:
    """Thresholds for detecting overlap between documents.

    A line is rare if it occurs in at most ``rare_documents`` documents. A document overlaps the first document that
    contains each of its rare lines. More frequent lines, such as a closing brace, count as overlap only once their
    total length reaches ``frequent_chars``. The default removes a passage no matter how many documents contain it; a
    higher value preserves notices and other boilerplate. Every common block of at least ``block_chars`` is removed
    from the later document of an overlapping pair, even if it has moved. Runs of shorter lines that total
    ``block_chars`` count towards overlap in the same way as single lines. A block shorter than ``block_chars`` may
    match by chance, so it is removed only if it is the later document's entire content.
    """

    block_chars: int = 30
    rare_documents: int = 10
    frequent_chars: int = 30


def drop_shared_blocks(
    documents: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Remove blocks found in an earlier document from each row's ``text``, and add a ``lines_deleted`` count.

    Lines are split on line feeds and compared ignoring leading and trailing spaces, tabs and carriage returns.
    Documents are ordered by ``doc_id`` (nulls last), then by text hash. Duplicate rows count as one document and get
    the same result. Lines repeated only within a document are kept. Null or empty text is unchanged, and text with
    all its lines removed becomes empty. Other columns are preserved, except that an existing ``lines_deleted`` is
    replaced. Empty input produces an empty result.
    """
    deduplicated_df = _remove_duplicate_blocks(documents, rules)
    return deduplicated_df.select(
        col("row").withField("lines_deleted", col("deleted")).alias("row")
    ).select("row.*")


def deduplicate_lines(
    documents: DataFrame,
    rules: OverlapRules = OverlapRules(),
    length_column: str | None = None,
) -> DataFrame:
    """Like :func:`drop_shared_blocks`, but return only the input columns and drop documents it leaves blank.

    If ``length_column`` exists, it is updated with the new character count of each shortened text.
    """
    retained_df = _remove_duplicate_blocks(documents, rules).filter(
        r"deleted = 0 OR row.text RLIKE '\\S'"
    )
    row = col("row")
    if length_column in documents.columns:
        length = F.length("row.text").cast(documents.schema[length_column].dataType)
        row = row.withField(
            length_column,
            when(col("deleted") > 0, length).otherwise(row[length_column]),
        )
    return retained_df.select(row.alias("row")).select("row.*")


def _remove_duplicate_blocks(documents: DataFrame, rules: OverlapRules) -> DataFrame:
    add_library_to_worker_path(documents.sparkSession)
    fingerprints = checkpoint_rows(
        _line_fingerprints(documents).withColumn(
            "runs", _multiline_prefixes(rules.block_chars)
        )
    )
    deletions = checkpoint_rows(
        _find_duplicate_lines(
            _find_overlapping_pairs(fingerprints, rules), fingerprints, rules
        )
    )

    joined_df = wrap_rows(documents, key=document_key()).join(
        deletions.hint("shuffle_hash"), "key", "left"
    )
    text = when(col("places").isNull(), col("row.text")).otherwise(
        _remove_lines("row.text", "places")
    )
    deleted_count = coalesce(array_size("places"), lit(0)).cast("bigint")
    return joined_df.select(
        col("row").withField("text", text).alias("row"), deleted_count.alias("deleted")
    )


def _split_lines(text_column: str) -> Column:
    return split(text_column, "\n")


def _remove_lines(text_column: str, positions_column: str) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), positions_column),
            lambda i: lines[i],
        )

    # Bind the lines to a lambda variable so that the text is split once rather than once per line.
    return array_join(
        transform(F.array(_split_lines(text_column)), filter_lines)[0], "\n"
    )


def _line_fingerprints(documents: DataFrame) -> DataFrame:
    """Compute the line ``lengths`` and two independent hashes per line for each distinct document.

    ``anchors`` are used to find candidate pairs and ``hashes`` to align them, so a hash collision among billions of
    lines does not cause a false deletion.
    """
    lines = transform(_split_lines("text"), lambda line: btrim(line, lit(" \t\r")))
    lines_df = documents.filter("text IS NOT NULL").select(
        document_key().alias("key"), lines.alias("lines")
    )
    return lines_df.selectExpr(
        "key",
        "transform(lines, line -> xxhash64(line)) AS anchors",
        "transform(lines, line -> xxhash64(1, line)) AS hashes",
        "transform(lines, line -> length(line)) AS lengths",
    ).dropDuplicates(["key"])


def _multiline_prefixes(block_chars: int) -> Column:
    """Return multiline block prefixes as a hash (``anchor``), first-line length (``chars``) and remainder (``rest``)."""
    prefix_type = pa.struct(
        {"anchor": pa.int64(), "chars": pa.int32(), "rest": pa.int32()}
    )

    def hash_prefixes(
        line_hashes: list[int], lengths: list[int]
    ) -> list[tuple[int, int, int]]:
        length_by_hash = dict(zip(line_hashes, lengths))
        return [
            (
                xxhash.xxh64_intdigest(array("q", prefix)) - 2**63,
                length_by_hash[prefix[0]],
                sum(map(length_by_hash.get, prefix[1:])),
            )
            for _, prefix in _iter_block_prefixes(
                line_hashes, length_by_hash, block_chars
            )
            if len(prefix) > 1
        ]

    def hash_batch_prefixes(anchors: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = zip(
            anchors.to_numpy(zero_copy_only=False),
            lengths.to_numpy(zero_copy_only=False),
        )
        return pa.array(
            [hash_prefixes(*(values.tolist() for values in row)) for row in rows],
            pa.list_(prefix_type),
        )

    return arrow_udf(
        hash_batch_prefixes, "array<struct<anchor: bigint, chars: int, rest: int>>"
    )("anchors", "lengths")


def _find_overlapping_pairs(fingerprints: DataFrame, rules: OverlapRules) -> DataFrame:
    """Pair each document's ``key`` with the keys of the ``earlier`` documents it overlaps."""
    line_anchors_sql = "zip_with(anchors, lengths, (anchor, chars) -> named_struct('anchor', anchor, 'chars', chars, 'rest', 0))"
    # Treat the full text as an extra line, long enough to count as overlap no matter how many copies exist.
    text_anchor_sql = f"named_struct('anchor', xxhash64(anchors), 'chars', {rules.frequent_chars}, 'rest', 0)"
    anchors = fingerprints.selectExpr(
        "key", f"inline(concat({line_anchors_sql}, runs, array({text_anchor_sql})))"
    ).filter("chars > 0")
    postings = anchors.groupBy("anchor", "key").agg(
        expr("sum(chars) AS chars"), expr("min(rest) AS rest")
    )
    anchor_stats = postings.groupBy("anchor").agg(
        expr("min(key) AS earlier"), expr("count(*) AS holders")
    )

    matches_by_pair = (
        postings.join(checkpoint_rows(anchor_stats.filter("holders > 1")), "anchor")
        .filter("key != earlier")
        .groupBy("key", "earlier")
    )
    line_chars_sql = "sum(chars) FILTER (WHERE rest = 0)"
    # Prefixes overlap. To avoid double counting, all but one of them contribute only their first line.
    prefix_chars_sql = (
        "sum(chars) FILTER (WHERE rest > 0) + min(rest) FILTER (WHERE rest > 0)"
    )
    overlap_condition = f"min(holders) <= {rules.rare_documents} OR greatest({line_chars_sql}, {prefix_chars_sql}) >= {rules.frequent_chars}"
    return (
        matches_by_pair.agg(expr(overlap_condition).alias("overlaps"))
        .filter("overlaps")
        .drop("overlaps")
    )


def _find_duplicate_lines(
    pairs: DataFrame, fingerprints: DataFrame, rules: OverlapRules
) -> DataFrame:
    """Return the positions (``places``) of the lines to remove from each later document."""

    def align_pair(
        earlier_hashes: list[int], later_hashes: list[int], lengths: list[int]
    ) -> list[int]:
        # The full text counts as a block regardless of its length, unless it is blank.
        return find_duplicate_positions(
            earlier_hashes,
            later_hashes,
            lengths,
            min(rules.block_chars, sum(lengths) or rules.block_chars),
        )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("earlier_hashes", "hashes", "lengths")
            )
            positions = [
                align_pair(*(values.tolist() for values in pair))
                for pair in zip(*columns)
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "places": pa.array(positions, pa.list_(pa.int32())),
                }
            )

    joined_df = pairs.join(fingerprints.drop("anchors", "runs"), "key")
    joined_df = joined_df.join(
        fingerprints.selectExpr("key AS earlier", "hashes AS earlier_hashes"), "earlier"
    ).drop("earlier")
    aligned_df = joined_df.mapInArrow(
        align_batches,
        f"key {joined_df.schema['key'].dataType.simpleString()}, places array<int>",
    )
    return (
        aligned_df.selectExpr("key", "explode(places) AS place")
        .groupBy("key")
        .agg(expr("collect_set(place) places"))
    )


def find_duplicate_positions(
    earlier_hashes: list[int],
    later_hashes: list[int],
    lengths: list[int],
    block_chars: int,
) -> list[int]:
    """Return the positions of the lines to remove from the later document, whose line lengths are ``lengths``.

    This covers common blocks of at least ``block_chars``, including moved blocks that the alignment misses.
    """
    aligned_blocks = (
        range(start, start + length)
        for _, start, length in find_common_blocks(earlier_hashes, later_hashes)
    )
    duplicates = {
        position
        for block in aligned_blocks
        if sum(lengths[block.start : block.stop]) >= block_chars
        for position in block
    }

    earlier_set = set(earlier_hashes)
    length_by_hash = {
        line_hash: length
        for line_hash, length in zip(later_hashes, lengths)
        if line_hash in earlier_set
    }
    if unaligned := [
        candidate
        for candidate in _iter_block_prefixes(later_hashes, length_by_hash, block_chars)
        if candidate[0] not in duplicates
    ]:
        first_starts = {
            prefix: start
            for start, prefix in reversed(
                list(_iter_block_prefixes(earlier_hashes, length_by_hash, block_chars))
            )
        }
        for start, prefix in unaligned:
            if start not in duplicates and prefix in first_starts:
                end = start + len(prefix)
                offset = first_starts[prefix] - start
                while (
                    end < min(len(later_hashes), len(earlier_hashes) - offset)
                    and later_hashes[end] == earlier_hashes[end + offset]
                ):
                    end += 1
                duplicates.update(range(start, end))
    return sorted(duplicates)


def _iter_block_prefixes(
    line_hashes: list[int], length_by_hash: dict[int, int], block_chars: int
) -> Iterator[tuple[int, tuple[int, ...]]]:
    """Yield each start position with its shortest run of lines in ``length_by_hash`` that reaches ``block_chars``."""
    for start, line_hash in enumerate(line_hashes):
        if total_chars := length_by_hash.get(line_hash):
            end = start + 1
            while (
                total_chars < block_chars
                and end < len(line_hashes)
                and line_hashes[end] in length_by_hash
            ):
                end, total_chars = (
                    end + 1,
                    total_chars + length_by_hash[line_hashes[end]],
                )
            if total_chars >= block_chars:
                yield start, tuple(line_hashes[start:end])
