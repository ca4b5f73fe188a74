"""Iterative graph algorithms as rounds of DataFrame joins and aggregations.

Each round is one Spark job whose result is checkpointed (written to the shared
checkpoint folder), so the lineage stays one round deep and a lost executor costs
at most one round. Only scalars (a convergence measure, a rank mass) reach the
driver between rounds.

* :func:`pagerank` iterates to a fixed point (no rank moving by more than ``tol``).
* :func:`connected_components` rewires edges into stars around each component's
  smallest node, until no edge changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import checkpoint_root


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank over weighted directed edges (src, dst, w); nodes are every src and dst.

    rank(v) = (1-d)/N + d * (sum over a of rank(a) * w(a,v) / out(a) + dangling / N),
    where ``dangling`` is the rank held by nodes without outgoing edges. Returns
    (node, rank); ranks sum to 1.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    norm = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).checkpoint(eager=True)
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
             .join(out.select(F.col("src").alias("node"), F.lit(False).alias("_has_out")), "node", "left")
             .select("node", F.col("_has_out").isNull().alias("dangling"))).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint(eager=True)
    dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    while True:
        contrib = (ranks.select(F.col("node").alias("src"), "rank").join(norm, "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (ranks.join(contrib, ranks["node"] == contrib["dst"], "left")
               .select("node", "dangling", F.col("rank").alias("old"),
                       (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"))
               .checkpoint(eager=True))
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dm")).first()
        ranks = new.select("node", "dangling", "rank")
        dangling_mass = stats["dm"]
        if stats["delta"] <= tol:
            break
    return ranks.select("node", "rank")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``a`` and ``b`` (undirected). Node
    values must be orderable. Returns (node, label).

    Edges are rewired until every one leads from a node to the smallest of its component:
    first each node's larger neighbours move to its smallest neighbour (large star), then
    its smaller ones do (small star). No step gathers a component or joins on its label.
    """
    checkpoint_root(nodes.sparkSession)
    a, b = F.col("a"), F.col("b")
    links = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(b, a))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        links = moved.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.distinct().join(links, F.col("node") == a, "left").select("node", F.coalesce(b, F.col("node")).alias("label"))
