"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import fits_broadcast, join_evenly
from skyledger.sources.scratch import materialize


def connected_components(
    edges: DataFrame,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
    finalize_threshold: int = 0,
) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another node by ``edges``, rows of ``(a, b)``.

    Each iteration merges every node into its leader: the node with the lowest hash among itself and its neighbours.
    The graph shrinks by a constant factor per iteration, so even a long chain converges in a logarithmic number of
    iterations, and no task holds a whole component or all edges of a high-degree node. The hashes are
    deterministic, so task retries produce the same result.

    If given, ``finalize`` replaces the last iterations: it labels the graph once at most ``finalize_threshold``
    edges remain.
    """
    edges = materialize(_deduplicate_edges(edges))
    leader_mappings = []
    while edges.count() > (finalize_threshold if finalize else 0):
        leaders = materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        partly_relabelled = _relabel_endpoint(edges, "a", leaders)
        # A non-broadcast join scans for hot keys first, so it reads its input more than once.
        partly_relabelled = (
            partly_relabelled
            if fits_broadcast(leaders)
            else materialize(partly_relabelled)
        )
        edges = materialize(
            _deduplicate_edges(_relabel_endpoint(partly_relabelled, "b", leaders))
        )
    labels = finalize(edges) if finalize else edges.toDF("node", "component").limit(0)
    for leaders in reversed(leader_mappings):
        joined_df = join_evenly(
            leaders,
            materialize(labels.withColumnRenamed("node", "leader")),
            ["leader"],
            "left",
        )
        labels = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    ordered_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered_edges.filter(F.col("a") != F.col("b")).distinct()


def _relabel_endpoint(edges: DataFrame, endpoint: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in the ``endpoint`` column of ``edges`` with its leader."""
    joined_df = join_evenly(
        edges, leaders.withColumnRenamed("node", endpoint), [endpoint], "inner"
    )
    return joined_df.withColumn(endpoint, F.col("leader")).select("a", "b")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*hashed_nodes).alias("bid")
    )
    return candidates.groupBy("node").agg(F.min("bid")["node"].alias("leader"))
