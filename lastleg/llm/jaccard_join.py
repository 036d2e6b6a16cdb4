"""An exact Jaccard similarity self-join on word shingles, using prefix filtering (Xiao et al., 2008).

The shingles in each set are sorted by ascending document frequency. Similar sets must share a prefix shingle, so only
prefix shingles are used as join keys. Candidates then pass through length, positional and suffix filters, and each
distinct pair is verified once against the full sets.

Clustering avoids enumerating all pairs within a group of duplicates. Identical sets are deduplicated first. Each set
is then compared with a representative (the most typical set) for each of its prefix shingles, which connects a cluster
of near-duplicates in a roughly linear number of comparisons. Where clusters share shingles, sets outside the largest
one are also compared with a representative of each size band. Finally, all candidate pairs that still span different
components are verified, so no match is missed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
)

from lastleg.llm.arrays import from_binary_array, parent_indices, concat_ranges
from lastleg.llm.components import connected_components
from lastleg.llm.overlap import suffix_length, verified_overlap
from lastleg.llm.rows import document_key, select_one_row_per_key
from lastleg.llm.shingles import EXACT_FREQUENCIES, RANK_SHIFT, build_ranked_sets
from lastleg.llm.tasks import hash_group_id, checkpoint_rows, checkpoint_with_metrics

# Target number of sets per cell (salt bucket) when joining the sets that share a shingle.
CELL_SETS = 64

_SIZE_BANDS_PER_DOUBLING = 32
# Maximum rounds of representative matching before all remaining candidates are verified. Affects cost, not results.
_HEURISTIC_ROUNDS = 4


class _CrossComponentIndex(NamedTuple):
    """An inverted index of the shingles that occur in multiple components.

    ``holders`` contains the postings, ``bands`` summarises them by shingle and approximate set size, and
    ``most_cells`` is the maximum number of cells in any band.
    """

    holders: DataFrame
    bands: DataFrame
    most_cells: int


def find_similarity_groups(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every row.

    Each document is represented by its set of ``width``-word shingles, with ASCII letters lowercased. Two documents
    match when their Jaccard similarity is at least ``percent`` percent, and ``component_id`` is the smallest id in the
    connected component. A text with fewer than ``width`` words has one shingle; a null or blank text has none and
    matches nothing. Rows that share an id are compared by their own texts, duplicate rows are preserved, and
    ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty input
    returns an empty result.
    """
    grouped = _assign_groups(documents, width, percent).withColumn(
        "repeat", explode(sequence(lit(1), "repeats"))
    )
    return grouped.selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "head.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return the row with the smallest id in each group from :func:`find_similarity_groups`, with all its columns."""
    representative_keys = (
        _assign_groups(documents, width, percent).filter("key = head").select("key")
    )
    return select_one_row_per_key(
        documents, document_key(), checkpoint_rows(representative_keys)
    )


def find_similar_pairs(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to those sets.

    The pairs have ``doc_id``, a larger ``other_id`` and ``jaccard``. Documents with identical sets are represented by
    their smallest id. The mapping gives that ``representative_id`` for each ``doc_id`` that may have a match. The
    number of pairs is quadratic in the size of a near-duplicate cluster; :func:`find_similarity_groups` avoids
    materialising them.
    """
    members, sets = _deduplicate_sets(documents, width, percent)
    index = _build_cross_component_index(
        _build_prefix_index(sets, percent).withColumn("component", col("set_id"))
    )
    edges = _verify(_cross_component_pairs(index), sets, percent)
    doc_pairs = edges.join(sets.selectExpr("set_id", "head.doc_id AS one"), "set_id")
    doc_pairs = doc_pairs.join(
        sets.selectExpr("set_id AS other_id", "head.doc_id AS other"), "other_id"
    )
    return (
        doc_pairs.selectExpr(
            "least(one, other) AS doc_id", "greatest(one, other) AS other_id", "jaccard"
        ),
        members.join(sets.select("digest", "head"), "digest").selectExpr(
            "key.doc_id", "head.doc_id representative_id"
        ),
    )


def _assign_groups(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each distinct document with its component's size and representative key (``head``)."""
    members, sets = _deduplicate_sets(documents, width, percent)
    components = _find_components(sets, percent)
    labelled_sets = _with_component(
        sets.select("set_id", "digest", "head", "row_count"), components
    )
    component_stats = checkpoint_rows(
        labelled_sets.groupBy("component").agg(
            expr("min(head) AS head"), expr("sum(row_count) AS row_count")
        )
    )
    stats_by_digest = labelled_sets.select("digest", "component").join(
        component_stats, "component"
    )
    isolated_docs = members.filter("digest IS NULL").selectExpr(
        "key", "repeats", "size", "key AS head", "repeats AS row_count"
    )
    matchable_docs = members.join(stats_by_digest, "digest").select(
        *isolated_docs.columns
    )
    return matchable_docs.unionByName(isolated_docs).withColumnRenamed(
        "row_count", "component_size"
    )


def _find_components(sets: DataFrame, percent: int) -> DataFrame:
    """Find the connected components of the similarity graph, skipping pairs that are already connected."""
    prefixes = checkpoint_rows(_build_prefix_index(sets, percent))
    checked_pairs = checkpoint_rows(_representative_pairs(prefixes))
    components = connected_components(
        _verify(checked_pairs, sets, percent).drop("jaccard")
    )

    def find_new_edges(pairs: DataFrame) -> tuple[DataFrame, int]:
        nonlocal checked_pairs
        unchecked_pairs = checkpoint_rows(
            pairs.join(checked_pairs, checked_pairs.columns, "left_anti")
        )
        checked_pairs = checked_pairs.union(unchecked_pairs)
        edges, metrics = checkpoint_with_metrics(
            _verify(unchecked_pairs, sets, percent).drop("jaccard")
        )
        return edges, metrics["row_count"]

    index = _build_cross_component_index(_with_component(prefixes, components))
    for _ in range(_HEURISTIC_ROUNDS if index.most_cells > 1 else 0):
        edges, edge_count = find_new_edges(_band_representative_pairs(index))
        if edge_count:
            components = connected_components(components.union(edges))
            index = _build_cross_component_index(_with_component(prefixes, components))
        if edge_count < CELL_SETS:
            break

    edges, edge_count = find_new_edges(_cross_component_pairs(index))
    return connected_components(components.union(edges)) if edge_count else components


def _deduplicate_sets(
    documents: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return all distinct documents, and the distinct sets with enough shared shingles to possibly match."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    members = checkpoint_rows(build_ranked_sets(documents, width, percent))
    agg_exprs = (
        "min(key) AS head",
        "count(*) AS copies",
        "sum(repeats) AS row_count",
        "first(shared) AS shared",
    )
    sets = (
        members.filter("digest IS NOT NULL")
        .groupBy("digest", "size")
        .agg(*map(expr, agg_exprs))
    )
    return members.drop("shared"), checkpoint_rows(
        sets.withColumn("set_id", monotonically_increasing_id())
    )


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per set and prefix shingle that may also occur in another set.

    ``reach`` is the positional filter bound: the maximum size of a matching set if this is the first common shingle,
    given the number of shingles remaining from its position. ``oddness`` is the negated mean frequency class of the
    set's shingles, so lower values indicate more typical sets.
    """

    def explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, offsets = from_binary_array(batch["shared"], np.int64)
            sizes = batch["size"].to_numpy()
            shared_counts = np.diff(offsets)
            prefix_lengths = shared_counts - suffix_length(sizes, percent)
            rows = parent_indices(prefix_lengths)
            positions = concat_ranges(offsets[:-1], prefix_lengths)
            copy_counts = np.minimum(
                batch["copies"].to_numpy()[rows], EXACT_FREQUENCIES - 1
            )
            in_other_sets = shingles[positions] >> RANK_SHIFT > copy_counts
            rows = rows[in_other_sets]
            positions = positions[in_other_sets]
            yield pa.record_batch(
                {
                    "shingle": shingles[positions],
                    "set_id": batch["set_id"].take(rows),
                    "size": sizes[rows],
                    "reach": (offsets[rows + 1] - positions)
                    * (100 + percent)
                    // percent
                    - sizes[rows],
                    "oddness": (
                        -np.add.reduceat(shingles >> RANK_SHIFT, offsets[:-1]) / sizes
                    )[rows],
                }
            )

    schema = "shingle bigint, set_id bigint, size bigint, reach bigint, oddness double"
    return sets.select("set_id", "size", "copies", "shared").mapInArrow(
        explode_prefixes, schema
    )


def _filter_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Return the distinct pairs that pass the positional filter.

    This also enforces the length filter, because ``reach`` never exceeds the set size divided by the threshold.
    """
    filtered = candidates.filter("size <= other.reach AND other.size <= reach")
    id_columns = ("set_id", "other.set_id")
    return filtered.select(
        least(*id_columns).alias("set_id"), greatest(*id_columns).alias("other_id")
    ).distinct()


def _representative_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each set with the representative (lowest ``oddness``) of each of its prefix shingles."""
    by_shingle = prefixes.groupBy("shingle")
    representatives = by_shingle.agg(
        expr("min(struct(oddness, set_id, size, reach)) AS other"),
        expr("count(*) AS holders"),
    )
    candidates = prefixes.join(
        checkpoint_rows(representatives.filter("holders > 1").drop("holders")),
        "shingle",
    )
    return _filter_candidate_pairs(candidates.filter("set_id != other.set_id"))


def _build_cross_component_index(prefixes: DataFrame) -> _CrossComponentIndex:
    counts_by_shingle = (
        prefixes.groupBy("shingle", "component").count().groupBy("shingle")
    )
    shingle_stats = counts_by_shingle.agg(
        expr("max_by(component, count) AS largest"), expr("count(*) AS components")
    )
    # Assign even band numbers to each shingle's largest component and odd ones to all others.
    band = expr(
        f"2 * floor(log2(size) * {_SIZE_BANDS_PER_DOUBLING}) + int(component != largest)"
    )
    postings = prefixes.join(
        checkpoint_rows(shingle_stats.filter("components > 1").drop("components")),
        "shingle",
    )
    postings = checkpoint_rows(postings.withColumn("band", band))
    agg_exprs = (
        "min(size) AS smallest",
        "max(reach) AS farthest",
        "min(struct(oddness, set_id, size, reach, component)) AS typical",
        f"int(ceil(count(*) / {CELL_SETS})) AS cells",
    )
    bands = postings.groupBy("shingle", "band").agg(*map(expr, agg_exprs))
    bands, metrics = checkpoint_with_metrics(
        bands, most_cells="coalesce(max(cells), 0)"
    )
    return _CrossComponentIndex(postings, bands, metrics["most_cells"])


def _probe_bands(index: _CrossComponentIndex) -> DataFrame:
    """Join each band to every ``other`` set that may have a match in it.

    Only sets outside a shingle's largest component are on the probe side, so pairs within it are never generated.
    """
    outside_largest = index.holders.filter("component != largest")
    probes = outside_largest.selectExpr(
        "shingle", "struct(set_id, size, reach, component) AS other"
    )
    return probes.join(index.bands, "shingle").filter(
        "smallest <= other.reach AND other.size <= farthest"
    )


def _band_representative_pairs(index: _CrossComponentIndex) -> DataFrame:
    return _filter_candidate_pairs(
        _probe_bands(index)
        .select("typical.*", "other")
        .filter("component != other.component")
    )


def _cross_component_pairs(index: _CrossComponentIndex) -> DataFrame:
    """Return all candidate pairs that span different components. Large bands are salted into cells to limit skew."""
    postings = index.holders.join(index.bands, ["shingle", "band"])
    postings = postings.withColumn("cell", hash_group_id(col("cells"), "set_id"))
    probes = _probe_bands(index).selectExpr(
        "shingle", "band", "explode(sequence(0, cells - 1)) AS cell", "other"
    )
    return _filter_candidate_pairs(
        postings.join(probes, ["shingle", "band", "cell"]).filter(
            "component != other.component"
        )
    )


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the ``pairs`` that meet the similarity threshold, with their ``jaccard`` score."""

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlap_args = []
            for shingles_col, size_col in (
                ("shared", "size"),
                ("other_shared", "other_size"),
            ):
                values, offsets = from_binary_array(batch[shingles_col], np.int64)
                overlap_args += [
                    np.split(values, offsets[1:-1]),
                    batch[size_col].to_numpy().tolist(),
                ]
            overlaps = np.array(
                [verified_overlap(*pair, percent) for pair in zip(*overlap_args)],
                np.int64,
            )
            union_sizes = (
                batch["size"].to_numpy() + batch["other_size"].to_numpy() - overlaps
            )
            scored = batch.select(["set_id", "other_id"]).append_column(
                "jaccard", pa.array(overlaps / union_sizes)
            )
            yield scored.filter(overlaps > 0)

    set_shingles = sets.select("set_id", "size", "shared")
    pairs_with_shingles = pairs.join(set_shingles, "set_id").join(
        set_shingles.toDF("other_id", "other_size", "other_shared"), "other_id"
    )
    return pairs_with_shingles.mapInArrow(
        filter_similar, "set_id bigint, other_id bigint, jaccard double"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components.toDF("set_id", "component"), "set_id", "left")
    return labelled.withColumn("component", coalesce("component", "set_id"))
