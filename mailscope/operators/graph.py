"""Iterative graph algorithms over edge DataFrames.

The algorithms iterate joins and aggregations on DataFrames.  Every few
iterations the current state is written to the shared checkpoint folder,
which cuts the lineage (plans stay small, and a lost executor costs only the
iterations since the last write).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.workspace import ensure_checkpoint_dir, stored


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _l1(a: DataFrame, b: DataFrame, col: str) -> float:
    joined = a.select("node", F.col(col).alias("_a")).join(b.select("node", F.col(col).alias("_b")), "node")
    return joined.agg(F.sum(F.abs(F.col("_a") - F.col("_b"))).alias("d")).first()["d"] or 0.0


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 1000,
    check_every: int = 10,
) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    ``edges`` has ``src, dst, weight``; returns ``node, rank`` solving
    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + dangling/N).

    When the teleport and the dangling redistribution are both uniform, r is
    the normalised solution of the linear system x = d * P^T x + (1-d)/N,
    whose iteration needs no global sum per step.  So every step is one join
    with the normalised edges (partitioned by source and checkpointed once)
    and one aggregation by destination.  ``check_every`` steps are chained in
    one plan, then checkpointed to the shared folder (cutting the lineage) and
    compared with the previous checkpoint until the L1 change falls below
    ``tol``.  A final global sum normalises the ranks.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = _cut(
        edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    norm = _cut(
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("weight") / F.col("w_out")).alias("p"))
        .repartition("src")
    )
    teleport = (1.0 - damping) / n
    x = _cut(nodes.withColumn("x", F.lit(1.0 / n)))
    last = x
    for i in range(1, max_iter + 1):
        inflow = x.join(norm, x["node"] == norm["src"]).groupBy("dst").agg(
            F.sum(F.col("x") * F.col("p")).alias("inflow")
        )
        x = nodes.join(inflow, nodes["node"] == inflow["dst"], "left").select(
            "node", (F.lit(teleport) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("x")
        )
        if i % check_every == 0 or i == max_iter:
            x = _cut(x)
            delta = _l1(x, last, "x")
            last = x
            if delta < tol:
                break
    else:
        raise RuntimeError(f"PageRank changed by {delta} in its last steps after {max_iter} steps; allow more")
    total = x.agg(F.sum("x").alias("s")).first()["s"]
    return x.select("node", (F.col("x") / F.lit(total)).cast("double").alias("rank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected connected components: ``node, component`` (smallest node label).

    Alternates two steps that re-attach edges to smaller nodes until every
    component is a star around its smallest node: first each node hands its
    larger neighbours to the smallest node it knows, then each node hands
    over its smaller ones.  Long chains shrink by a factor per round, so the
    number of rounds grows with the logarithm of the graph's size and not
    with its diameter.  A hub's smallest neighbour is found by a two-phase
    aggregate, and joining it back to the edges can be split by Spark.
    """
    pairs = edges.select("src", "dst").where("src is not null and dst is not null")
    nodes = pairs.select(F.col("src").alias("node")).union(pairs.select(F.col("dst").alias("node"))).distinct()
    links = stored(
        pairs.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(),
        "graph",
    )
    state = _fingerprint(links)
    while True:
        # ``links`` runs from the larger node to the smaller one.
        both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("root"))
        up = both.join(least, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("root").alias("dst")).distinct()
        least = up.groupBy("src").agg(F.min("dst").alias("root"))
        down = up.join(least, "src").where("dst <> root").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
        links = stored(down.union(least.select("src", F.col("root").alias("dst"))).distinct(), "graph")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return nodes.join(links.select(F.col("src").alias("node"), F.col("dst").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("component")
    )


def _regrouped(links: DataFrame, rounds: int) -> DataFrame:
    """``node, community`` after ``rounds`` in which nodes join the neighbouring community that suits them best.

    What counts is the weight of a node's links into a community beyond what
    chance would give.  Half of the nodes, drawn anew in each round, may move,
    so that two nodes do not keep swapping places.  Ends early when at most one
    node in a thousand would still move.
    """
    nodes = stored(links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("k")).withColumn("community", F.col("node")), "graph")
    total, count = nodes.agg(F.sum("k"), F.count("*")).first()
    outer = links.where("src <> dst")
    for i in range(rounds):
        sums = nodes.groupBy("community").agg(F.sum("k").alias("sum_k"))
        near = outer.join(nodes.select(F.col("node").alias("dst"), "community"), "dst")
        near = near.groupBy(F.col("src").alias("node"), "community").agg(F.sum("weight").alias("w"))
        stay = nodes.select("node", "community", F.lit(0.0).alias("w"))
        options = near.union(stay).groupBy("node", "community").agg(F.sum("w").alias("w")).join(sums, "community")
        own = nodes.select("node", "k", F.col("community").alias("now"))
        others_k = F.col("sum_k") - F.when(F.col("community") == F.col("now"), F.col("k")).otherwise(0.0)
        gain = F.round(F.col("w") - F.col("k") * others_k / total, 9)
        scored = options.join(own, "node").withColumn("gain", gain)
        best = scored.groupBy("node", "k", "now").agg(
            F.max_by("community", F.struct("gain", F.col("community") == F.col("now"), "community")).alias("best")
        )
        may_move = F.xxhash64("node", F.lit(i)) % 2 == 0
        choice = F.when(may_move, F.col("best")).otherwise(F.col("now"))
        nodes = stored(best.select("node", "k", choice.alias("community"), (F.col("best") != F.col("now")).alias("restless")), "graph")
        if nodes.where("restless").count() <= count / 1000:
            break
        nodes = nodes.drop("restless")
    return nodes.select("node", "community")


def _modularity(links: DataFrame) -> float:
    """Share of the link weight inside the nodes, beyond what chance would give."""
    inside = F.sum(F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0.0))
    sums = links.groupBy("src").agg(F.sum("weight").alias("k"), inside.alias("inside"))
    k, inside, squares = sums.agg(F.sum("k"), F.sum("inside"), F.sum(F.col("k") * F.col("k"))).first()
    return inside / k - squares / (k * k) if k else 0.0


def communities(edges: DataFrame, rounds: int = 8, least_gain: float = 1e-3) -> DataFrame:
    """``node, community``: groups with many links inside and few between them (Louvain method).

    ``edges`` has ``src, dst, weight``; direction and links to oneself are
    ignored.  Nodes move between communities for ``rounds`` rounds, each
    community then becomes one node of a smaller graph, and so on until the
    modularity grows by less than ``least_gain``.  A community is named after
    its smallest node.
    """
    edges = edges.select("src", "dst", F.col("weight").cast("double").alias("weight"))
    turned = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    nodes = edges.union(turned).where("src is not null").select(F.col("src").alias("node")).distinct()
    links = edges.union(turned).where("src <> dst").groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    links = stored(links, "graph")
    members = stored(nodes.withColumn("community", F.col("node")), "graph")
    quality = _modularity(links)
    while True:
        moved = _regrouped(links, rounds)
        ends = lambda side: moved.select(F.col("node").alias(side), F.col("community").alias(f"{side}_c"))
        merged = links.join(ends("src"), "src").join(ends("dst"), "dst").groupBy("src_c", "dst_c").agg(F.sum("weight").alias("weight"))
        merged = stored(merged.select(F.col("src_c").alias("src"), F.col("dst_c").alias("dst"), "weight"), "graph")
        before, quality = quality, _modularity(merged)
        if quality - before < least_gain:
            break
        moved = moved.select(F.col("node").alias("community"), F.col("community").alias("next"))
        members = stored(members.join(moved, "community", "left").select("node", F.coalesce("next", "community").alias("community")), "graph")
        links = merged
    names = members.groupBy("community").agg(F.min("node").alias("name"))
    return members.join(names, "community").select("node", F.col("name").alias("community"))


def _fingerprint(links: DataFrame) -> tuple:
    """A count and checksum that tell whether a set of links has changed."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
