"""A manifest of a corpus: one hash tree, with a proof for every document.

Each document is a leaf. The leaves of a source form a tree of their own, and
the sources' tops form the last one, whose top stands for the whole corpus.
A proof lists the siblings on the way up; whoever holds a document and its
proof can recompute the top without any other document.

The nodes below one parent are spread into slots by conditional aggregates.
All slots together are hashed into the parent; all but a node's own are its
siblings. Runs of ``3 ** LEVELS`` leaves climb that many levels within one
task, so a tree needs one shuffle for each such run of levels, and no task
holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelens.llm.storage import checkpointed, ready_to_join

#: Nodes below one parent, and levels climbed between two shuffles.
FANOUT, LEVELS = 3, 8
#: Most rows of a table of upper nodes, each with its path, that is broadcast.
MOST_BROADCAST = 20_000
#: One step for each level: what stands before and after the node among its siblings.
PATH = "array<struct<before: string, after: string>>"


def joined_hash(*parts: Column) -> Column:
    """SHA-256 of the parts written one after another, as lowercase hex; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def field(value: Column) -> Column:
    """A value with its size in front, so that no two lists of values are written alike; null is ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _numbered(nodes: DataFrame, order: list[Column]) -> DataFrame:
    """``nodes`` with their ``place`` in ``tree`` (from 0) and its ``size``; stored.

    The rows are sorted by range over all tasks. A row's place is its place
    in its task's part of the tree, after the sizes of the parts before.
    """
    nodes = checkpointed(nodes.orderBy("tree", *order).withColumn("at", F.monotonically_increasing_id()))
    nodes = nodes.withColumn("part", F.shiftright("at", 33))
    parts = nodes.groupBy("tree", "part").agg(F.min("at").alias("from"), F.count("*").alias("rows"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns({
        "before": F.coalesce(F.sum("rows").over(before), F.lit(0)), "size": F.sum("rows").over(Window.partitionBy("tree")),
    })
    return (
        nodes.join(ready_to_join(parts), ["tree", "part"])
        .withColumn("place", F.col("at") - F.col("from") + F.col("before")).drop("at", "part", "from", "before", "rows")
    )


def _climbed(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with the ``path`` of siblings up to ``levels`` levels, and the hash ``top`` reached.

    A step of the path holds the siblings before and after the node. ``run``
    is the top's own place. A tree that has one node left climbs no further.
    """
    nodes = nodes.withColumns({
        "run": F.floor(F.col("place") / FANOUT ** levels), "top": F.col("node"), "path": F.array().cast(PATH),
    }).repartition("tree", "run")
    for level in range(levels):
        number = F.floor(F.col("place") / FANOUT ** level)
        slot = F.pmod(number, F.lit(FANOUT))
        parent = Window.partitionBy("tree", "run", F.floor(F.col("place") / FANOUT ** (level + 1)))
        slots = [f"slot{x}" for x in range(FANOUT)]
        nodes = nodes.withColumns({x: F.max(F.when(slot == n, F.col("top"))).over(parent) for n, x in enumerate(slots)})
        siblings = F.array(F.struct(
            F.concat_ws("", *[F.when(slot > n, F.col(x)) for n, x in enumerate(slots)]).alias("before"),
            F.concat_ws("", *[F.when(slot < n, F.col(x)) for n, x in enumerate(slots)]).alias("after"),
        ))
        rises = F.col("size") > FANOUT ** level
        nodes = nodes.withColumns({
            "path": F.when(rises, F.concat("path", siblings)).otherwise(F.col("path")),
            "top": F.when(rises, joined_hash(*[F.col(x) for x in slots])).otherwise(F.col("top")),
        }).drop(*slots)
    return nodes


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes (``tree, place, size, node``), then the tops of their runs, until every tree has one."""
    tiers, alone = [nodes], False
    while not alone:
        reached = _climbed(tiers[-1], levels).filter(F.col("place") % FANOUT ** levels == 0)
        tiers.append(checkpointed(reached.select(
            "tree", F.col("run").alias("place"), F.ceil(F.col("size") / FANOUT ** levels).alias("size"), F.col("top").alias("node"),
        )))
        alone = tiers[-1].filter("size > 1").isEmpty()
    return tiers


def _with_paths(tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The lowest tier with ``siblings``, the whole path, and what else ``above`` tells of each ``tree`` and ``place`` of the highest."""
    told = [x for x in above.columns if x not in ("tree", "place")]
    for nodes in reversed(tiers[:-1]):
        above = above.select("tree", F.col("place").alias("run"), *told)
        above = (
            _climbed(nodes, levels).join(ready_to_join(above, MOST_BROADCAST), ["tree", "run"])
            .withColumn("siblings", F.concat("path", "siblings")).drop("run", "path", "top")
        )
    return above


def folded(node: Column, path: Column) -> Column:
    """The top that a node and its path of siblings lead to."""
    return F.aggregate(path, node, lambda below, step: joined_hash(step["before"], below, step["after"]))


def leaf_hash(fields: list[Column]) -> Column:
    """The leaf of a document with these fields."""
    return joined_hash(*[field(x) for x in fields])


def corpus_manifest(docs: DataFrame, fields: list[str], also: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """One row per document with its place in the corpus' hash tree, and the proof of it.

    A leaf is the hash of the document's ``fields``. The leaves of a source
    ascend by ``doc_id``, the sources bytewise; null comes first in both. Rows
    with the same source and id are ordered by their leaves, so the manifest
    doesn't depend on the order of rows.

    Returns ``doc_id``, ``leaf``, ``subroot`` (the source's top), ``root``,
    ``siblings`` (the proof, level by level: an array of ``before`` and
    ``after``) and ``also``, an expression over the document. Other columns are
    ignored. An empty table has an empty manifest. ``levels`` is how many
    levels are climbed between two shuffles; it doesn't change the result.
    """
    leaves = docs.select(
        field(F.col("source")).alias("tree"), "source", "doc_id", leaf_hash([F.col(x) for x in fields]).alias("node"),
        (F.lit(None) if also is None else also).alias("also"),
    )
    tiers = _tiers(_numbered(leaves, [F.asc_nulls_first("doc_id"), F.col("node")]), levels)
    names = ready_to_join(docs.select(field(F.col("source")).alias("tree"), "source").distinct())
    tops = tiers[-1].join(names, "tree").select(F.lit("").alias("tree"), F.col("tree").alias("of"), "source", "node")
    upper = _tiers(_numbered(tops, [F.asc_nulls_first("source")]), levels)
    root = upper[-1].select("tree", "place", F.array().cast(PATH).alias("siblings"), F.col("node").alias("root"))
    subroots = _with_paths(upper, root, levels).select(F.col("of").alias("tree"), F.lit(0).alias("place"), "siblings", "root", F.col("node").alias("subroot"))
    return _with_paths(tiers, subroots, levels).select("doc_id", F.col("node").alias("leaf"), "subroot", "root", "siblings", "also")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of ``documents``, and whether it notices line breaks lost from the texts of about half of them."""
    docs, fields = spark.read.parquet(f"{root}/documents.parquet"), ["doc_id", "source", "lang", "n_chars", "text"]
    changed = leaf_hash([F.translate(x, "\n", "") if x == "text" else F.col(x) for x in fields])
    sent = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, changed)
    found = corpus_manifest(docs, fields, also=sent).withColumn("folded_root", folded(F.coalesce("also", "leaf"), F.col("siblings")))
    proof = F.array_join(F.transform("siblings", lambda x: F.concat(x["before"], x["after"])), "")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
