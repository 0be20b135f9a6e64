"""Breadth-first search and influence scores over an edge table.

The search takes one join per level.  Each round joins the current frontier (the nodes found in the previous
round) to the edges, removes nodes already visited with an anti-join and
writes the rest, and only them, under the next distance in the shared folder.
The loop stops when a round adds no node.  Every plan stays one round deep
and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import work_path

# Nodes of a graph whose scores may be broadcast in every round, about 2 MB at most.
BROADCAST_NODES = 100_000


def links_in_parts(edges: DataFrame, hub_links: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """The links (node, part, next), and the number of ``parts`` of nodes with over ``hub_links``.

    All other nodes have part 0 only.  Links are partitioned by node and part, so those of a
    hub spread over many tasks.
    """
    counts = edges.groupBy("node").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > hub_links)
    counts.select("node", F.ceil(F.col("n") / hub_links).cast("int").alias("parts")).write.parquet(f"{folder}-hubs")
    hubs = edges.sparkSession.read.schema("node long, parts int").parquet(f"{folder}-hubs")
    part = F.pmod(F.xxhash64("next"), F.coalesce("parts", F.lit(1))).cast("int")
    return edges.join(hubs, "node", "left").select("node", part.alias("part"), "next").repartition("node", "part"), hubs


def bfs_distances(edges: DataFrame, start: int, src: str = "src", dst: str = "dst",
                  max_rounds: int | None = None, hub_links: int = 100_000) -> DataFrame:
    """(node, distance) for every node reachable from ``start`` (start at 0).

    ``edges`` holds distinct directed edges.  Distances are the fewest edges on
    a path, so cycles do not change the result.
    """
    spark = edges.sparkSession
    folder = work_path(spark, "bfs")

    def nodes(path: str = folder) -> DataFrame:
        return (spark.read.schema("node long, distance int").option("basePath", folder).parquet(path))

    # Edges are partitioned once and cached, so each round's join only moves the frontier
    # (or broadcasts it when it is small).
    links, hubs = links_in_parts(edges.select(F.col(src).alias("node"), F.col(dst).alias("next")), hub_links, folder)
    links = links.cache()
    depth, found = 0, f"{folder}/distance=0"
    spark.createDataFrame([(int(start),)], "node long").write.parquet(found)
    try:
        while max_rounds is None or depth < max_rounds:
            parts = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
            frontier = nodes(found).select("node").join(hubs, "node", "left").select("node", parts)
            depth += 1
            reached = (frontier.join(links, ["node", "part"]).select(F.col("next").alias("node"))
                       .distinct().join(nodes().select("node"), "node", "left_anti"))
            found = f"{folder}/distance={depth}"
            reached.write.parquet(found)
            if nodes(found).isEmpty():
                break
    finally:
        links.unpersist()
    return nodes()


def with_inflow(scores: DataFrame, links: DataFrame, n_nodes: int) -> DataFrame:
    """``scores`` (node, score, out_links) with the ``inflow`` that each node gets over ``links``.

    A broadcast passes the scores through the Spark driver in every round, so it is left to
    graphs of few nodes.
    """
    near = (lambda df: df) if n_nodes <= BROADCAST_NODES else (lambda df: df.hint("merge"))
    shares = scores.select(F.col("node").alias("src"), F.try_divide("score", "out_links").alias("share"))
    passed = (links.join(near(shares), "src")
              .groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("inflow")))
    return scores.join(near(passed), "node", "left").fillna(0.0, ["inflow"])


def influence_scores(edges: DataFrame, nodes: DataFrame, damping: float = 0.85,
                     tolerance: float = 1e-5) -> DataFrame:
    """(node, in_links, score): how much weight reaches a node along directed links.

    A node passes ``damping`` of its score on, in equal parts over its links; the rest, and
    what nodes without links hold, goes to all nodes alike.  Scores sum to 1.  ``edges`` (src,
    dst) and ``nodes`` (node) are distinct.  Each round is written to the shared folder, and
    the last one changes no score by more than ``tolerance`` of itself.
    """
    spark, folder = edges.sparkSession, work_path(edges.sparkSession, "influence")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = saved(edges.select("src", "dst"), "links")
    out = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_links"))
    into = links.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_links"))
    graph = saved(nodes.join(out, "node", "left").join(into, "node", "left").fillna(0), "nodes")
    n = graph.count()
    if not n:
        return graph.select("node", "in_links", F.lit(0.0).alias("score"))
    scores, step, change = graph.withColumn("score", F.lit(1.0 / n)), 0, 1.0
    while change > tolerance:
        step += 1
        flow = saved(with_inflow(scores, links, n), f"round-{step}")
        linked = flow.agg(F.sum("inflow")).first()[0]
        score = F.lit((1 - damping * linked) / n) + damping * F.col("inflow")
        change = flow.agg(F.max(F.abs(score - F.col("score")) / score)).first()[0]
        scores = flow.select("node", "out_links", "in_links", score.alias("score"))
    return scores.select("node", "in_links", "score")
