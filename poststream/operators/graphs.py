"""Graph jobs over posts and authors: conversations, thread roots and author PageRank.

All three are iterative and run as rounds of joins and aggregations over edge tables, with a
checkpoint every few rounds; no component, thread or neighbourhood is ever gathered in one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poststream.session import cut_lineage, stored


def id_order(post_id: Column) -> Column:
    """A sort key that orders digit strings as unsigned integers, ties broken by the text."""
    stripped = F.regexp_replace(post_id, r"^0+(?=.)", "")
    return F.struct(F.length(stripped).alias("n"), stripped.alias("s"), post_id.alias("id"))


def reference_edges(post_table: DataFrame) -> DataFrame:
    """``(post_id, ref_id, ref_type)`` for every reference between two known posts."""
    refs = post_table.select("post_id", F.posexplode("references").alias("position", "r")).select(
        "post_id", "position", F.col("r.id").alias("ref_id"), F.col("r.type").alias("ref_type")
    )
    known = post_table.select(F.col("post_id").alias("ref_id"))
    return refs.join(known, "ref_id", "left_semi")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("m"))
    low = low.select("a", F.least("a", "m").alias("m"))
    return (
        both.filter(F.col("b") > F.col("a"))
        .join(low, "a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = oriented.groupBy("a").agg(F.min("b").alias("m"))
    members = oriented.unionByName(oriented.select("a", F.col("a").alias("b")))
    return (
        members.join(low, "a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, root)``: every node with the smallest node of its component.

    ``nodes`` has one column ``node`` and ``edges`` columns ``a``, ``b`` of the same ordered
    type. Alternates the large-star and small-star rounds of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (SoCC 2014) until the edge set stops changing; then
    every edge links a node to its component's minimum.
    """
    current = edges.filter(F.col("a") != F.col("b")).select("a", "b").distinct()
    current = cut_lineage(current)
    changed = 1
    while changed:
        nxt = _small_star(_large_star(current))
        nxt = cut_lineage(nxt)
        changed = nxt.exceptAll(current).unionByName(current.exceptAll(nxt)).limit(1).count()
        current = nxt
    roots = current.groupBy("a").agg(F.min("b").alias("root"))
    return nodes.join(roots.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root")
    )


def conversation_components(post_table: DataFrame) -> DataFrame:
    """Each post with the connected conversation it belongs to, references taken undirected."""
    nodes = post_table.select(id_order(F.col("post_id")).alias("node"))
    edges = reference_edges(post_table).select(
        id_order(F.col("post_id")).alias("a"), id_order(F.col("ref_id")).alias("b")
    )
    comp = connected_components(nodes, edges).select(
        F.col("node.id").alias("post_id"), F.col("root.id").alias("component")
    )
    digits = F.col("post_id").rlike(r"^[0-9]+$")
    per = comp.groupBy("component").agg(
        F.count(F.lit(1)).alias("component_size"),
        F.min(F.when(digits, F.lit(0)).otherwise(F.lit(1))).alias("all_digits_flag"),
        F.max(F.when(digits, F.lit(0)).otherwise(F.lit(1))).alias("any_text"),
        F.min("post_id").alias("min_text"),
    )
    labelled = comp.join(per, "component")
    return labelled.select(
        "post_id",
        F.when(F.col("any_text") == 1, F.col("min_text")).otherwise(F.col("component")).alias("component_id"),
        "component_size",
    )


def thread_roots(post_table: DataFrame) -> DataFrame:
    """Root and depth of every post, following first references back by pointer doubling.

    Each round replaces a post's pointer by its pointer's pointer and adds their step counts, so a chain of
    any length settles in about log2(length) rounds. Only posts with a parent take part. A chain to a root has a
    post at every smaller depth, so once a round settles none, the posts still moving are those whose chain
    revisits a post; they get null root and depth.
    """
    posts = post_table.select("post_id", F.get("references", 0)["id"].alias("first_ref"))
    known = post_table.select(F.col("post_id").alias("parent_id"))
    nodes = stored(posts.join(known, F.col("first_ref") == F.col("parent_id"), "left").select("post_id", "parent_id"), "parents")
    ptr = nodes.where("parent_id IS NOT NULL").select(
        "post_id", F.col("parent_id").alias("ptr"), F.lit(1).cast("long").alias("steps")
    )
    before, moving = None, -1
    while moving not in (0, before):
        hop = ptr.select(F.col("post_id").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("steps").alias("steps2"))
        ptr = stored(ptr.join(hop, "ptr", "left").select(
            "post_id",
            F.coalesce("ptr2", "ptr").alias("ptr"),
            (F.col("steps") + F.coalesce("steps2", F.lit(0))).alias("steps"),
            F.col("ptr2").isNotNull().alias("moving"),
        ), "pointers")
        before, moving = moving, ptr.where("moving").count()
    root = F.when(F.col("parent_id").isNull(), F.col("post_id")).when(~F.col("moving"), F.col("ptr"))
    depth = F.when(F.col("parent_id").isNull(), F.lit(0)).when(~F.col("moving"), F.col("steps"))
    return nodes.join(ptr, "post_id", "left").select(
        "post_id", "parent_id", root.alias("root_id"), depth.cast("int").alias("depth")
    )


def thread_sizes(post_table: DataFrame, roots: DataFrame) -> DataFrame:
    joined = roots.filter(F.col("root_id").isNotNull()).join(
        post_table.select("post_id", "author_id", "first_published"), "post_id"
    )
    return (
        joined.groupBy("root_id")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.countDistinct("author_id").alias("authors"),
            F.max("depth").alias("max_depth"),
            F.min("first_published").alias("first_published"),
            F.max("first_published").alias("last_published"),
        )
        .filter(F.col("posts") >= 2)
    )


def author_graph(post_table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Authors of all posts, and weighted edges ``u -> v`` for references between their posts."""
    authors = post_table.filter(F.col("author_id").isNotNull()).select(F.col("author_id").alias("node")).distinct()
    refs = post_table.filter(F.col("author_id").isNotNull()).select(
        F.col("author_id").alias("src"), F.explode("references").alias("r")
    ).select("src", F.col("r.id").alias("ref_id"))
    targets = post_table.filter(F.col("author_id").isNotNull()).select(
        F.col("post_id").alias("ref_id"), F.col("author_id").alias("dst")
    )
    edges = (
        refs.join(targets, "ref_id")
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    return authors, edges


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             block: int = 20) -> DataFrame:
    """Weighted PageRank: ranks sum to 1 and the rank of nodes without out-edges spreads evenly.

    With a uniform teleport and dangling rank spread evenly, the PageRank vector is the fixed
    point of ``x = 1/n + d * P^T x`` scaled to sum 1, where ``P`` holds the out-edge shares.
    Each round adds the last change ``r`` to ``x`` and passes ``r`` on along the edges. A node also sends
    its own ``x`` to itself, so a round is one join with the edges, which stay where they are, and one
    aggregation. Ranks are stored after every ``block`` rounds; iteration stops when a round changes the
    scaled ranks by less than ``tol`` in L1. Until then, changes that shrink at a steady rate are
    summed up at once (Kamvar et al., "Extrapolation Methods for Accelerating PageRank", 2003).
    """
    spark = nodes.sparkSession
    authors = stored(nodes.select("node", F.monotonically_increasing_id().alias("n")), "authors")
    edges = stored(edges, "author-edges")
    n = authors.count()
    if n == 0:
        return nodes.select(
            F.col("node").alias("author_id"), F.lit(0.0).alias("rank"), F.lit(0).cast("bigint").alias("in_weight")
        )
    number = lambda name, to: authors.select(F.col("node").alias(name), F.col("n").alias(to))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    shares = edges.join(out_w, "src").join(number("src", "a"), "src").join(number("dst", "b"), "dst").select(
        F.col("a").alias("n"), F.col("b").alias("to"), (F.lit(damping) * F.col("weight") / F.col("out")).alias("share")
    )
    own = authors.select("n", F.col("n").alias("to"), F.lit(None).cast("double").alias("share"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = shares.unionByName(own).repartition(parts, "n").persist(StorageLevel.MEMORY_AND_DISK)

    def step(state: DataFrame) -> DataFrame:
        kept = F.col("share").isNull()
        return links.join(state, "n").groupBy(F.col("to").alias("n")).agg(
            F.sum(F.when(kept, F.col("x") + F.col("r"))).alias("x"),
            F.coalesce(F.sum(F.col("share") * F.col("r")), F.lit(0.0)).alias("r"),
            F.sum(F.when(kept, F.col("r"))).alias("before"),
        )

    state = authors.select("n", F.lit(0.0).alias("x"), F.lit(1.0 / n).alias("r"))
    while True:
        for _ in range(block):
            state = step(state)
        state = stored(state, "ranks")
        total, change, before = state.agg(F.sum("x"), F.sum(F.abs("r")), F.sum(F.abs("before"))).collect()[0]
        if change / total < tol:
            break
        rate = change / before
        if rate < 1:
            ahead = state.select(
                "n",
                (F.col("x") + F.col("before") * rate / (1 - rate)).alias("x"),
                ((F.col("r") - F.col("before") * rate) / (1 - rate)).alias("r"),
            )
            # Where changes shrink at several rates, or swing, summing them up would lead away.
            if ahead.agg(F.sum(F.abs("r"))).collect()[0][0] < change:
                state = ahead
    links.unpersist()
    in_w = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("in_weight"))
    return authors.join(state, "n").join(in_w, "node", "left").select(
        F.col("node").alias("author_id"),
        (F.col("x") / total).alias("rank"),
        F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight"),
    )
