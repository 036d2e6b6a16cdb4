"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew. The index is a
DataFrame with one row of flat arrays per shard, and can be stored as Parquet. Queries are sent to every shard in
blocks, and the per-shard results are merged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from lastleg.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from lastleg.llm.hnsw import Graph
from lastleg.llm.tasks import (
    repartition_evenly,
    required_group_count,
    hash_group_id,
    checkpoint_rows,
)

_QUERY_BATCH_SIZE = 256
_INDEX_SCHEMA = (
    "shard int, dimensions int, links int, layer_sizes array<bigint>, neighbours array<int>, vectors array<double>, "
    "vec_ids array<bigint>, id_bounds array<bigint>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class IndexSettings:
    """HNSW build settings. Each node gets ``links`` neighbours, chosen from the top ``beam`` insertion candidates."""

    shard_vectors: int = 8192
    links: int = 16
    beam: int = 64


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Build a sharded HNSW index from a DataFrame with ``vec_id`` and ``embedding`` columns.

    A row is skipped if its id is null, or its vector is null, all zero, or has a null or non-finite component.
    Duplicate vectors within a shard share one node with several ids. Each dimensionality gets a separate graph.
    """
    vectors = _filter_valid_embeddings(embeddings)
    num_shards = required_group_count(vectors.count(), settings.shard_vectors)
    sharded = repartition_evenly(
        vectors.withColumn("shard", hash_group_id(num_shards, "vec_id")),
        "shard",
        num_shards,
    )
    return checkpoint_rows(
        sharded.groupBy("shard", "dimensions").applyInArrow(
            lambda rows: _build_shard_index(rows, settings), _INDEX_SCHEMA
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 128,
    block_queries: int = 8192,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` has the same columns and validity rules as the indexed table. A query only matches vectors of the same
    dimensionality, and never its own id. Scores are inner products of the original vectors in double precision, and
    ties go to the smaller id. Duplicate ids on either side are deduplicated, keeping the best score. Other columns are
    ignored, and the result is empty if either input is. A larger ``beam`` increases both recall and cost.
    """
    queries = _filter_valid_embeddings(queries)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = required_group_count(queries.count(), block_queries)
    num_tasks = num_shards * num_blocks

    shard_task_ids = explode(
        sequence(col("shard") * num_blocks, (col("shard") + 1) * num_blocks - 1)
    )
    query_task_ids = explode(
        sequence(
            hash_group_id(num_blocks, "vec_id"), lit(num_tasks - 1), lit(num_blocks)
        )
    )
    shard_groups = repartition_evenly(
        index.withColumn("visit", shard_task_ids), "visit", num_tasks
    ).groupBy("visit", "dimensions")
    query_groups = repartition_evenly(
        queries.withColumn("visit", query_task_ids), "visit", num_tasks
    ).groupBy("visit", "dimensions")
    candidates = shard_groups.cogroup(query_groups).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, max(beam, k + 1)),
        "query_id bigint, vec_id bigint, score double",
    )
    rank = expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "array_size(embedding) AS dimensions"
    )
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    return vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .cast(pa.float64())
        .to_numpy()
        .reshape(len(rows), -1)
    )


def _scale_to_float32(vectors: np.ndarray, axis: int | None) -> np.ndarray:
    """Cast to float32 for graph traversal, after max-abs scaling so that inner products cannot overflow."""
    return (vectors / np.abs(vectors).max(axis, keepdims=True)).astype(np.float32)


def _build_shard_index(rows: pa.Table, settings: IndexSettings) -> pa.Table:
    unique_vectors, inverse_indices = np.unique(
        _to_embedding_matrix(rows), axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[order]
    nodes, vec_ids = np.unique(
        [np.argsort(order)[inverse_indices.ravel()], rows["vec_id"].to_numpy()], axis=1
    )
    graph = Graph.build(_scale_to_float32(vectors, None), settings.links, settings.beam)
    arrays = {
        "layer_sizes": graph.layer_sizes,
        "neighbours": graph.neighbours,
        "vectors": vectors.ravel(),
        "vec_ids": vec_ids,
        "id_bounds": lengths_to_offsets(np.bincount(nodes)),
    }
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "dimensions": rows["dimensions"][:1],
            "links": pa.array([settings.links], pa.int32()),
            **{
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in arrays.items()
            },
        }
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam: int
) -> pa.Table:
    if not len(shard) or not len(query_block):
        return _RESULT_SCHEMA.empty_table()
    array_columns = ("vectors", "layer_sizes", "neighbours", "vec_ids", "id_bounds")
    vectors, layer_sizes, neighbours, vec_ids, id_bounds = (
        shard[name][0].values.to_numpy() for name in array_columns
    )
    vectors = vectors.reshape(layer_sizes[0], -1)
    graph = Graph(
        _scale_to_float32(vectors, None),
        layer_sizes,
        shard["links"][0].as_py(),
        neighbours,
    )

    results = []
    for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
        batch = query_block[start : start + _QUERY_BATCH_SIZE]
        queries = _to_embedding_matrix(batch)
        nodes = graph.search(_scale_to_float32(queries, 1), beam)
        scores = np.where(nodes >= 0, _inner_products(queries, vectors, nodes), -np.inf)
        # Keep k + 1 candidates, since one may be the query itself. Keep ties too, so they can be broken by id later.
        rows, columns = np.nonzero(
            (nodes >= 0) & (scores >= np.sort(scores, axis=1)[:, -k - 1, None])
        )
        top_nodes = nodes[rows, columns]
        id_counts = np.minimum(np.diff(id_bounds)[top_nodes], k + 1)
        query_ids = batch["vec_id"].to_numpy()[rows]
        top_scores = scores[rows, columns]
        results.append(
            (
                query_ids.repeat(id_counts),
                vec_ids[concat_ranges(id_bounds[top_nodes], id_counts)],
                top_scores.repeat(id_counts),
            )
        )
    return _top(
        pa.table([np.concatenate(column) for column in zip(*results)], _RESULT_SCHEMA),
        k,
    )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Compute inner products in a fixed summation order, so that equal vectors get equal scores in every shard."""
    scores = np.zeros(nodes.shape)
    for component in range(queries.shape[1]):
        scores += queries[:, component, None] * vectors[:, component][nodes]
    return scores


def _top(candidates: pa.Table, k: int) -> pa.Table:
    without_self_matches = candidates.filter(
        candidates["query_id"].to_numpy() != candidates["vec_id"].to_numpy()
    )
    deduplicated = without_self_matches.group_by(
        ["query_id", "vec_id"], use_threads=False
    ).aggregate([("score", "max")])
    deduplicated = deduplicated.rename_columns({"score_max": "score"}).select(
        _RESULT_SCHEMA.names
    )
    deduplicated = deduplicated.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    return deduplicated.filter(
        concat_ranges(0, np.diff(run_offsets(deduplicated["query_id"].to_numpy()))) < k
    )
