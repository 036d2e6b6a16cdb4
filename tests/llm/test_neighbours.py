import numpy as np
import pytest

from lastleg.llm.hnsw import Graph
from lastleg.llm.neighbours import IndexSettings, build_index, search_index
from lastleg.llm.queries import nearest_neighbours
from tests.llm.corpus import read_rows, with_conflicting_columns


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")


def compute_recall(rows, vectors, k):
    """Return recall@k and assert that scores are exact and sorted. A vector's ID is its index in ``vectors``."""
    hits = 0
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        exact_top_k = [i for i in np.argsort(-scores, kind="stable") if i != query_id][
            :k
        ]
        results = sorted(row[1:] for row in rows if row.query_id == query_id)
        ranked_ids = sorted(
            (vec_id for _, vec_id, _ in results),
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        assert results == [
            (rank, vec_id, scores[vec_id])
            for rank, vec_id in zip(range(1, k + 1), ranked_ids, strict=True)
        ]
        hits += len(set(exact_top_k) & set(ranked_ids))
    return hits / len(rows)


def test_hnsw_graph_has_multiple_layers_with_intra_layer_edges():
    graph = Graph.build(
        np.random.default_rng(0).normal(size=(900, 8)).astype(np.float32),
        links=6,
        beam=20,
    )
    assert len(graph.layer_sizes) > 2 and graph.neighbours.ndim == 1
    for level, size in enumerate(graph.layer_sizes):
        for node, row in enumerate(graph.layer(level).tolist()):
            neighbours = [neighbour for neighbour in row if neighbour >= 0]
            assert (
                len(set(neighbours)) == len(neighbours) >= min(6, size - 1)
                and node not in neighbours
                and max(row) < size
            )


@pytest.mark.parametrize("shape", ["uneven lengths", "crowds"])
def test_sharded_search_meets_recall_target(spark, tmp_path, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32))
    if shape == "crowds":
        vectors[:1000] = vectors[0]
        vectors[1000:1900] = vectors[1000] + 0.02 * vectors[1000:1900]
    else:
        vectors *= rng.lognormal(sigma=0.7, size=(3000, 1))
    embeddings = make_vectors_df(spark, enumerate(vectors.tolist()))
    build_index(embeddings, IndexSettings(shard_vectors=1200)).write.parquet(
        str(tmp_path / "index")
    )
    index = spark.read.parquet(str(tmp_path / "index"))

    assert sorted(
        vec_id for shard in index.select("vec_ids").collect() for vec_id in shard[0]
    ) == list(range(3000))
    rows = search_index(
        index, embeddings.filter("vec_id % 20 = 0"), 20, block_queries=60
    ).collect()
    assert index.count() == 3 and compute_recall(rows, vectors, 20) >= 0.95


def test_query_meets_recall_target(spark, sample_dir):
    embedding_rows = sorted(
        read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    assert (
        compute_recall(
            nearest_neighbours(spark, sample_dir).collect(),
            np.array([row["embedding"] for row in embedding_rows]),
            20,
        )
        >= 0.95
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [(0, [1.0, 0.0])] * 2 + [
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [1.0, 1.0]),
        (1, [-1e100, 0.0]),
        (4, [9.0]),
    ]
    embeddings = with_conflicting_columns(
        make_vectors_df(
            spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
        )
    )
    result = search_index(
        build_index(embeddings), embeddings.filter("vec_id = 0 OR vec_id >= 4"), 20
    )
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1e100),
    ]
