"""Connected components for graphs of any size, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.staging import StagingStore


def connected_components(edges: DataFrame, store: StagingStore) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` has two columns of the same type, ``a`` and ``b``. Each iteration contracts every node into the
    lowest-ranked of itself and its neighbours. Iterations alternate between ranking by node value, which
    collapses a star centred on its smallest node in one step, and ranking by hash, which shrinks even a long
    chain by a constant factor. The number of iterations is therefore logarithmic (randomised contraction;
    Bögeholz et al., 2020). Neighbours are only ever aggregated, and both sides of each join are
    materialized, so Spark can split the skewed partitions of high-degree nodes.
    """
    edges = store(_deduplicate_edges(edges))
    contractions = []
    while not edges.isEmpty():
        contractions.append(store(_elect_leaders(edges, step=len(contractions))))
        edges = store(
            _deduplicate_edges(
                relabel(relabel(edges, "a", contractions[-1]), "b", contractions[-1])
            )
        )
    if not contractions:
        return edges.toDF("node", "component")

    labels = contractions.pop()
    while contractions:
        labels = relabel(contractions.pop(), "component", labels)
    labels = store(labels)
    min_nodes = labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    return store(relabel(labels, "component", store(min_nodes)))


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    lookup = components.select(
        F.col("node").alias(column), F.col("component").alias("_component")
    )
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_component", column)).select(
        *df.columns
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _elect_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Choose each node's new label for one contraction step.

    When ranking by hash, leaves always take their neighbour's id; otherwise half of a hub's leaves would remain.
    """
    by_hash = step % 2 == 1
    rank_a, rank_b = (
        F.xxhash64(F.lit(step), endpoint) if by_hash else F.col(endpoint)
        for endpoint in "ab"
    )
    directed_edges = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    )
    candidates = edges.select(
        F.inline(F.array(*directed_edges)),
        F.when(rank_a <= rank_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        F.least(rank_a, rank_b).alias("lot"),
    )
    leader = F.min_by("leader", "lot")
    if by_hash:
        leader = F.when(F.count("*") == 1, F.min("other")).otherwise(leader)
    return candidates.groupBy("node").agg(leader.alias("component"))
