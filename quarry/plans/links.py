"""Directed link graph from adjacency lines: search state and hop distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cleaning import strip
from quarry.operators.graph import bfs_distances, influence_scores
from quarry.sources.tables import read_table

UNVISITED_DISTANCE = 9999


def adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "adjacency_lines")


def line_ids(raw: DataFrame) -> DataFrame:
    """Per line: the ids split at runs of white space, empty pieces dropped."""
    return raw.select(F.split(strip("value"), r"\s+", -1).alias("ids")).select(
        F.filter("ids", lambda x: x != "").alias("ids")).filter(F.size("ids") > 0)


def edges_from_lines(raw: DataFrame) -> DataFrame:
    """Distinct directed edges (src, dst): first id of a line to every further id."""
    ids = line_ids(raw)
    # explode_outer + NULL filter: a plain explode makes Catalyst add a size() > 0 filter
    # that evaluates the array expression a second and third time.
    return (ids.select(F.col("ids")[0].cast("long").alias("src"),
                       F.explode_outer(F.slice("ids", 2, 1 << 30)).alias("dst"))
               .filter(F.col("dst").isNotNull())
               .select("src", F.col("dst").cast("long").alias("dst"))
               .distinct())


def nodes_from_lines(raw: DataFrame) -> DataFrame:
    """Distinct ids that start a line."""
    return line_ids(raw).select(F.col("ids")[0].cast("long").alias("node")).distinct()


def bfs_state(raw: DataFrame, start: int) -> DataFrame:
    """Node, ascending distinct neighbours, distance and colour per line-starting node."""
    ids = line_ids(raw)
    per_line = ids.select(F.col("ids")[0].cast("long").alias("node"),
                          F.transform(F.slice("ids", 2, 1 << 30), lambda x: x.cast("long"))
                          .alias("targets"))
    # explode_outer keeps a node whose lines list no neighbour (collect_set skips the NULL).
    grouped = (per_line.select("node", F.explode_outer("targets").alias("t"))
               .groupBy("node")
               .agg(F.array_sort(F.collect_set("t")).alias("neighbours")))
    is_start = F.col("node") == F.lit(int(start))
    return grouped.select(
        "node", "neighbours",
        F.when(is_start, F.lit(0)).otherwise(F.lit(UNVISITED_DISTANCE)).alias("distance"),
        F.when(is_start, F.lit("GRAY")).otherwise(F.lit("WHITE")).alias("color"))


def link_bfs_state(spark: SparkSession, base_dir: str, start: int = 1) -> DataFrame:
    """Search state for every node that starts a line, start node grey at 0."""
    return bfs_state(adjacency(spark, base_dir), start)


def link_hop_distance(spark: SparkSession, base_dir: str, start: int = 1) -> DataFrame:
    """Fewest directed hops from ``start`` to every node it reaches."""
    return bfs_distances(edges_from_lines(adjacency(spark, base_dir)), start)


def link_target_distance(spark: SparkSession, base_dir: str, start: int = 1,
                         target: int | None = None) -> DataFrame:
    """Hops from start to target (NULL if unreachable) and how many nodes start reaches."""
    raw = adjacency(spark, base_dir)
    if target is None:
        target = nodes_from_lines(raw).agg(F.max("node")).first()[0]
    dist = bfs_distances(edges_from_lines(raw), start)
    return dist.agg(
        F.lit(int(start)).cast("long").alias("start"),
        F.lit(target).cast("long").alias("target"),
        F.min(F.when(F.col("node") == F.lit(target), F.col("distance"))).cast("int").alias("distance"),
        F.count(F.lit(1)).alias("reached"))


def link_influence(spark: SparkSession, base_dir: str, damping: float = 0.85) -> DataFrame:
    """Influence of every node: it is high where influential nodes point to it."""
    raw = adjacency(spark, base_dir)
    edges = edges_from_lines(raw)
    nodes = nodes_from_lines(raw).union(edges.select("dst")).distinct()
    return influence_scores(edges, nodes, damping)


# --------------------------------------------------------- SQL oracles

_EDGES_CTE = r"""
WITH ids AS (
  SELECT list_filter(string_split_regex(regexp_replace(value, '^\s+|\s+$', '', 'g'), '\s+'),
                     lambda x: x <> '') AS ids
  FROM adjacency_lines
), lines AS (SELECT * FROM ids WHERE len(ids) > 0),
edges AS (
  SELECT DISTINCT CAST(ids[1] AS BIGINT) AS src, CAST(unnest(ids[2:]) AS BIGINT) AS dst FROM lines
)
"""

LINK_BFS_STATE_SQL = _EDGES_CTE + """, nodes AS (SELECT DISTINCT CAST(ids[1] AS BIGINT) AS node FROM lines)
SELECT n.node, coalesce(list_sort(list(DISTINCT e.dst) FILTER (WHERE e.dst IS NOT NULL)), []) AS neighbours,
  CASE WHEN n.node = 1 THEN 0 ELSE 9999 END AS distance,
  CASE WHEN n.node = 1 THEN 'GRAY' ELSE 'WHITE' END AS color
FROM nodes n LEFT JOIN edges e ON e.src = n.node GROUP BY n.node
"""

LINK_HOP_DISTANCE_SQL = _EDGES_CTE.replace("WITH ids", "WITH RECURSIVE ids", 1) + """,
bound AS (SELECT count(*) AS n FROM (SELECT src FROM edges UNION SELECT dst FROM edges)),
walk(node, distance) AS (
  SELECT CAST(1 AS BIGINT), 0
  UNION
  SELECT e.dst, w.distance + 1 FROM walk w JOIN edges e ON e.src = w.node
  WHERE w.distance < (SELECT n FROM bound)
)
SELECT node, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY node
"""
