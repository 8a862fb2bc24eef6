"""Merkle manifest of a dataset: a hash tree per source, and a tree over the sources.

Each row is a leaf. Every ``ARITY`` consecutive nodes of a source become one parent until one is
left; the sources' roots are joined the same way. A row's *path* lists its siblings level by level,
so a single row can be checked against the root without reading any other.

A level is a window over the leaves in order: a node stands on the row of its first leaf, its
siblings stand a fixed number of rows before and after it, and the row of a first child hashes the
parent. Whole runs of ``ARITY ** LEVELS`` leaves go to a task together, so a source of any size
spreads over many tasks, and what is left of each run is a leaf of the next, far smaller, round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poststream.llm import tables
from poststream.session import stored

ARITY = 3
LEVELS = 8
SPAN = ARITY**LEVELS
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of texts, concatenated."""
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(*fields: Column) -> Column:
    """Hash of a row's fields. Each is written with its length, so no two rows read alike; null is ``-``."""
    written = [F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")) for f in fields]
    return digest(*[F.coalesce(w, F.lit("-")) for w in written])


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``pos`` in their ``tree`` (from 0) and the tree's ``total``, written once.

    Rows are sorted over all tasks, so a tree that holds most rows spreads over many of them. Only
    one count per tree and task is summed up.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered-leaves").withColumn("task", F.shiftright("at", 33))
    counts = ordered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        "tree", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total")
    )
    return ordered.join(counts, ["tree", "task"]).withColumn("pos", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _climb(nodes: DataFrame) -> DataFrame:
    """Adds to ``tree, pos, total, hash`` the ``path`` of each node within its ``run`` of ``SPAN`` nodes.

    ``top`` is what becomes of the run, on the row of its first node and null elsewhere.
    """
    kept = list(nodes.columns)
    nodes = nodes.selectExpr(*kept, f"pos div {SPAN} AS run", "hash AS top")
    order = "OVER (PARTITION BY tree, run ORDER BY pos"
    for level in range(LEVELS):
        step = ARITY**level
        slot, width = f"pos div {step} % {ARITY}", f"ceil(total / {step})"
        before = [f"if({slot} >= {k}, lag(top, {k * step}) {order}), '')" for k in range(ARITY - 1, 0, -1)]
        after = [f"if({slot} + {k} < {ARITY} AND pos div {step} + {k} < {width}, lead(top, {k * step}) {order}), '')" for k in range(1, ARITY)]
        siblings = f"struct(concat({', '.join(before)}) AS before, concat({', '.join(after)}) AS after)"
        nodes = nodes.selectExpr("*", f"if(pos % {step} = 0 AND {width} > 1, {siblings}, null) AS level{level}")
        parent = f"CASE WHEN {width} = 1 THEN top WHEN {slot} = 0 THEN sha2(concat(top, level{level}.after), 256) END AS top"
        nodes = nodes.selectExpr(*kept, "run", *[f"level{k}" for k in range(level + 1)], parent)
    path = [f"last(level{k}, true) {order} ROWS UNBOUNDED PRECEDING)" for k in range(LEVELS)]
    return nodes.selectExpr(*kept, "run", "top", f"array_compact(array({', '.join(path)})) AS path")


def _runs(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The climbed nodes, and per ``tree`` and ``run`` the rest of the path (``upper``) and the tree's ``root``."""
    climbed = _climb(nodes)
    tops = climbed.where("top is not null").select(
        "tree", F.col("run").alias("pos"), F.ceil(F.col("total") / SPAN).alias("total"), F.col("top").alias("hash")
    )
    tops = stored(tops, "manifest-runs")
    if tops.where("total > 1").isEmpty():
        return climbed, tops.select("tree", F.col("pos").alias("run"), F.array().cast(PATH).alias("upper"), F.col("hash").alias("root"))
    higher, rest = _runs(tops)
    joined = higher.join(rest, ["tree", "run"])
    return climbed, joined.select("tree", F.col("pos").alias("run"), F.concat("path", "upper").alias("upper"), "root")


def manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the ``subroot`` of their source, the ``root`` of all and the ``path`` that leads there.

    ``leaves`` has ``source``, ``doc_id``, ``leaf`` and any other columns but those added here. Sources
    are ordered by their bytes and leaves by ``doc_id``, null first. Of rows with one id the smaller
    hash comes first; repeated rows are leaves of their own. An empty table gives no rows.
    """
    row = F.struct(*leaves.columns).alias("row")
    tree = F.coalesce(F.concat(F.lit(":"), "source"), F.lit("")).alias("tree")
    rows = _placed(leaves.select(tree, "doc_id", F.col("leaf").alias("hash"), row), ["doc_id", "hash"])
    climbed, upper = _runs(rows)
    subroots = upper.where("run = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), F.col("root").alias("hash"))
    sources, rest = _runs(_placed(subroots, ["source_tree"]))
    above = sources.join(rest.withColumnRenamed("root", "whole"), ["tree", "run"]).select(
        F.col("source_tree").alias("tree"), F.concat("path", "upper").alias("above"), "whole"
    )
    climbed = climbed.select("tree", "run", "row", "path")
    return climbed.join(upper.join(above, "tree"), ["tree", "run"]).select(
        "row.*", F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("path", "upper", "above").alias("path")
    )


def proof_report(spark: SparkSession, root: str) -> DataFrame:
    """Leaf, roots and proof of every document in the folder ``root``, and whether a changed copy passes.

    The copy has lost its line breaks where the checksum of ``doc_id`` is even. A null id has no checksum
    and no change.
    """
    docs = tables.read(spark, root, "documents", *FIELDS)
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    hashes = docs.select(
        "doc_id", "source", leaf_hash(*map(F.col, FIELDS)).alias("leaf"), leaf_hash(*map(F.col, FIELDS[:-1]), text).alias("copy")
    )
    siblings = F.flatten(F.transform("path", lambda level: F.array(level["before"], level["after"])))
    return manifest(hashes).select(
        "doc_id", "leaf", "subroot", "root", digest(F.array_join(siblings, "")).alias("proof_sha256"), fold(F.col("copy"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
