"""Connected components of a large undirected graph, with DataFrame joins and aggregations.

The algorithm alternates the large-star and small-star steps of Kiveris, Lattanzi, Mirrokni, Rastogi
and Vassilvitskii, "Connected Components in MapReduce and Beyond" (SoCC 2014), which converge in
O(log^2 n) rounds to one star per component centred on the component's smallest node:

- large-star: every node links each strictly larger neighbour to the smallest node of its closed
  neighbourhood;
- small-star: every node links itself and each smaller neighbour to the smallest of them.

Edges stay as many as at the start (each step emits at most one edge per input edge), nothing is
collected to the driver, and each round is checkpointed to the session's checkpoint folder so the
lineage stays short and a lost executor costs at most one round. A component's centre soon has an
edge to every member, so joins on the node key go through ``balanced_join`` with the hub nodes
salted.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.operators.joins import balanced_join, find_hot_keys
from padron.session import checkpoint_root

# Safety bound on rounds; the algorithm needs O(log^2 n), a few dozen even for billions of nodes.
MAX_ROUNDS = 200


def _normalize(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Edges as (hi, lo) with hi > lo, self-loops and repeats removed."""
    return (
        edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where(F.col("hi") != F.col("lo"))
        .dropDuplicates()
    )


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    both = edges.select(F.col("hi").alias("src"), F.col("lo").alias("dst")).unionByName(
        edges.select(F.col("lo").alias("src"), F.col("hi").alias("dst"))
    )
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m")).withColumnRenamed("src", "node")
    larger = both.where(F.col("dst") > F.col("src"))
    hot = find_hot_keys(larger, ["src"], total_rows=n_edges)["src"]
    linked = balanced_join(larger, smallest, "src", "node", hot=hot)
    return _normalize(linked, "dst", "m")


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m")).withColumnRenamed("hi", "node")
    hot = find_hot_keys(edges, ["hi"], total_rows=n_edges)["hi"]
    linked = balanced_join(edges, smallest, "hi", "node", hot=hot)
    to_smallest = linked.select(F.col("lo").alias("a"), F.col("m").alias("b")).unionByName(
        smallest.select(F.col("node").alias("a"), F.col("m").alias("b"))
    )
    return _normalize(to_smallest, "a", "b")


def _round_state(edges: DataFrame) -> tuple[int, bool]:
    """(number of edges, whether the edges form one star per component), in one aggregation.

    Stars mean: every node with a smaller neighbour has exactly one, and that neighbour has none
    smaller. Per node, count its smaller neighbours and note whether it has a larger one.
    """
    roles = edges.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    per_node = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    broken = (F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))
    state = per_node.agg(
        F.coalesce(F.sum("up"), F.lit(0)).alias("edges"),
        F.coalesce(F.max(broken.cast("int")), F.lit(0)).alias("broken"),
    ).first()
    return int(state["edges"]), state["broken"] == 0


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of an edge, root being the smallest node of its component.

    Nodes are comparable keys (for example ids); self-loops are ignored, so a node with only a
    self-loop does not appear.
    """
    checkpoint_root(edges.sparkSession)
    current = _normalize(edges, a, b).checkpoint(eager=True)
    for _ in range(MAX_ROUNDS):
        n_edges, stars = _round_state(current)
        if stars:
            break
        # Both steps keep at most as many edges as they receive. The large-star result is read
        # twice by the small-star step, so it is kept while that step runs; the round's output is
        # checkpointed, which cuts the lineage once per round.
        large = _large_star(current, n_edges).persist(StorageLevel.MEMORY_AND_DISK)
        current = _small_star(large, n_edges).checkpoint(eager=True)
        large.unpersist()
    else:
        raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")
    members = current.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    centres = current.select(F.col("lo").alias("node"), F.col("lo").alias("root")).dropDuplicates()
    return members.unionByName(centres)
