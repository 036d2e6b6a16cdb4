"""Distributed connected components using randomised graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lastleg.llm.tasks import spill_to_parquet, checkpoint_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint in ``edges``, which must have two integer columns.

    Each component is identified by one of its node ids. In each pass, every node merges into its lowest-hash neighbour
    unless its own hash is lower, until no edges remain. Each pass removes a constant fraction of the nodes, regardless
    of the graph's diameter.
    """
    normalised_edges = edges.toDF("one", "other").selectExpr(
        "bigint(one) AS one", "bigint(other) AS other"
    )
    return _contract_graph(checkpoint_rows(normalised_edges), level=0)


def _contract_graph(edges: DataFrame, level: int) -> DataFrame:
    # Use each seed for two passes: the first merges a star's centre into its lowest-hash node, the second the rest.
    seed = level // 2
    min_hash_endpoint = (
        f"if(xxhash64({seed}, one) < xxhash64({seed}, other), one, other)"
    )
    endpoints = edges.selectExpr(
        "explode(array(one, other)) AS node", f"{min_hash_endpoint} AS low"
    )
    leaders = checkpoint_rows(
        endpoints.groupBy("node").agg(
            expr(f"min_by(low, xxhash64({seed}, low)) AS leader")
        )
    )
    contracted = (
        edges.join(leaders.toDF("one", "first"), "one")
        .join(leaders.toDF("other", "second"), "other")
        .filter("first != second")
        .selectExpr("least(first, second) AS one", "greatest(first, second) AS other")
        .distinct()
    )
    # Spill to Parquet to reset the plan statistics. A checkpoint would preserve the joins' size estimate, whose digit
    # count triples with each pass until query planning stalls.
    contracted = spill_to_parquet(contracted, "edges")
    if contracted.isEmpty():
        return leaders.toDF("node", "component")
    leader_components = _contract_graph(contracted, level + 1).toDF(
        "leader", "component"
    )
    return checkpoint_rows(
        leaders.join(leader_components, "leader", "left").selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    )
