"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Every row has a digest, its leaf.  The leaves of a source, in order of ``doc_id``, are hashed
in runs of 16 into parents, these into theirs, and so on up to the source's subroot; the
subroots give the root of the whole dataset in the same way.  Whoever knows the root can check
one row by hashing its leaf with its siblings on every level, without reading the other rows.

Trees are built in aligned blocks of 256 nodes, two levels at a time.  A block keeps each
level as one string of 64-character digests, so a run is a substring of fixed width, its
parent the hash of that substring, and a node's siblings are the substrings beside it.  The
blocks' roots are the nodes of the next round.  The siblings above a block are the same for
all its rows and are joined to the block, not to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

_DIGEST, _FAN_OUT = 64, 16
_RUN, _BLOCK = _DIGEST * _FAN_OUT, _FAN_OUT * _FAN_OUT


def _field(value: str | Column) -> Column:
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(text: str | Column = "text") -> Column:
    """SHA-256 of a document's columns, each with its length in bytes; nulls differ from ''."""
    return F.sha2(F.concat(*map(_field, ("doc_id", "source", "lang", "n_chars", text))), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` (from 0) in their ``tree`` and the tree's ``size``.

    Nodes are dealt by ranges of the order, so a tree with most of them spreads over many
    tasks, each of which numbers its own part.
    """
    dealt = stored(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()),
                   "ordered-nodes")
    parts = dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.select("tree", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"),
                                F.sum("n").over(Window.partitionBy("tree")).alias("size")), "tree-parts")
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return dealt.withColumn("within", within).join(parts, ["tree", "part"]).withColumn(
        "place", F.col("first") + F.col("within")).drop("part", "first", "within")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block: its ``members`` (all columns but the digest), its two levels and their ``top``."""
    members = [c for c in nodes.columns if c not in ("tree", "size", "digest", "place")]
    member = F.struct("place", "digest", *members)
    rows = nodes.groupBy("tree", "size", F.floor(F.col("place") / _BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(member)).alias("members"))
    levelled = rows.withColumn("level", F.array_join(F.transform("members", lambda m: m["digest"]), ""))
    runs = F.sequence(F.lit(1), F.length("level"), F.lit(_RUN))
    parents = F.array_join(F.transform(runs, lambda at: F.sha2(F.substring("level", at, F.lit(_RUN)), 256)), "")
    top = (F.when(F.col("size") == 1, F.col("level")).when(F.col("size") <= _FAN_OUT, F.col("parents"))
           .otherwise(F.sha2("parents", 256)))
    plain = F.transform("members", lambda m: m.dropFields("digest"))
    return levelled.withColumn("parents", parents).withColumn("top", top).withColumn("members", plain)


def _rounds(nodes: DataFrame, order: list[str]) -> list[DataFrame]:
    """The blocks of every round; the last has one block per tree, whose ``top`` is the tree's root."""
    rounds = [stored(_blocks(_numbered(nodes, order)), "blocks")]
    while rounds[-1].filter(F.col("size") > _BLOCK).limit(1).count():
        above = rounds[-1].select("tree", F.ceil(F.col("size") / _BLOCK).alias("size"),
                                  F.col("block").alias("place"), F.col("top").alias("digest"))
        rounds.append(stored(_blocks(above), "blocks"))
    return rounds


def _beside(level: str, at: Column) -> Column:
    """The digests of a run before and after the one at number ``at`` of its level."""
    run = F.substring(F.col(level), F.floor(at / _FAN_OUT).cast("int") * _RUN + 1, F.lit(_RUN))
    own = at % _FAN_OUT * _DIGEST
    return F.struct(F.substring(run, F.lit(1), own).alias("before"),
                    F.substring(run, own + _DIGEST + 1, F.lit(_RUN)).alias("after"))


def _members(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every member of the blocks with its ``digest`` and the ``path`` of siblings to the root.

    ``above`` holds the path of each block, and what else its members are to carry.
    """
    carried = [c for c in above.columns if c not in ("tree", "block", "path")]
    rows = blocks.join(above, ["tree", "block"]).select(
        "tree", "size", "level", "parents", "path", *carried, F.posexplode("members").alias("at", "member"))
    lowest, higher = _beside("level", F.col("at")), _beside("parents", F.floor(F.col("at") / _FAN_OUT).cast("int"))
    own = (F.when(F.col("size") > _FAN_OUT, F.array(lowest, higher))
           .when(F.col("size") > 1, F.array(lowest)).otherwise(F.array().cast(above.schema["path"].dataType)))
    digest = F.substring(F.col("level"), F.col("at") * _DIGEST + 1, F.lit(_DIGEST))
    return rows.select("tree", "member.*", *carried, digest.alias("digest"), F.concat(own, "path").alias("path"))


def _with_paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes of the first round with their paths; ``above`` has one row per tree."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in rounds[:0:-1]:
        above = _members(blocks, above).withColumnRenamed("place", "block").drop("digest")
    return _members(rounds[0], stored(above, "paths"))


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the ``subroot`` of their source, the ``root`` and the ``path`` between.

    ``leaves`` has ``source``, ``doc_id``, ``leaf`` and any further columns under other names
    than those of the trees.  The path lists, level by level from the leaf, the siblings
    ``before`` and ``after`` the row's own node; it is empty if there is only one row.  Sources
    are in bytewise order, a null one first.  Rows with the same ``doc_id`` are ordered by
    leaf, and those without one come first.  An empty table has no rows and no root.
    """
    own = [c for c in leaves.columns if c not in ("source", "leaf")]
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.struct(*own).alias("row"), "doc_id", F.col("leaf").alias("digest"))
    sources = _rounds(rows, ["doc_id", "digest"])
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    whole = _rounds(subroots, ["name"])
    top = whole[-1].select("tree", F.col("top").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    above = _with_paths(whole, top).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    source = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30))
    return _with_paths(sources, above).select(
        source.alias("source"), "row.*", F.col("digest").alias("leaf"), "subroot", "root", "path")


def folded_root(leaf: str | Column, path: str = "path") -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def verify_documents(docs: DataFrame, received: str) -> DataFrame:
    """Check the texts in column ``received`` against the manifest of ``docs``.

    Per row: ``doc_id``, its proof and whether the received text leads to the same root.
    """
    as_received = F.when(~F.col(received).eqNullSafe(F.col("text")), leaf_digest(received))
    proofs = merkle_proofs(docs.select("source", "doc_id", leaf_digest().alias("leaf"),
                                       as_received.alias("received_leaf")))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    folded = proofs.withColumn("folded_root", folded_root(F.coalesce("received_leaf", "leaf")))
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
