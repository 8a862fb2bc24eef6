"""Near-duplicate vectors, found on a pruned neighbour graph.

Vectors are dealt to the shards of their few nearest medoids, so shards overlap. Each shard links
its vectors to near ones and prunes links that a detour makes needless; a vector's lists from all
its shards are united. Every vector is then searched for in its shards: a greedy walk from the
shard's medoid, and from the vector's own place, leads to its surroundings, and the search widens
as long as it finds vectors within range. Cosines are checked in double precision. The share of
links found is measured against brute force, and more overlap is used until it is high enough.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.llm import tables
from poststream.llm.components import connected_components
from poststream.session import stored

MIN_COSINE = 0.9
# Rows per shard aimed at, and the most that one task takes of a shard at once.
SHARD_ROWS = 2000
BLOCK_ROWS = 4096
OVERLAP = 3
# Vectors the medoids are picked from, and vectors whose links are counted by brute force.
SAMPLE_ROWS = 20_000
AUDIT_ROWS = 1000
MIN_RECALL = 0.98
NEAR, FAR, DEGREE, DETOUR = 24, 8, 16, 1.2
RETURNS = 3
# A search widens around vectors that miss the range by no more than this.
SLACK = 0.05
BEAM = 8
QUERIES = 256


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column as unit vectors in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows that can be compared: finite, not zero, and of the most common length."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(good)
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (common.n if common else 0))


def pick_medoids(vectors: DataFrame, rows: int) -> np.ndarray:
    """Vectors that stand for the shards, none near another, so a tight group gets one of them."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    points = matrix(sample["embedding"].combine_chunks())
    wanted = max(1, ceil(rows / SHARD_ROWS))
    chosen = [0]
    nearest = points @ points[0]
    while len(chosen) < wanted:
        free = np.flatnonzero(nearest < 0.8)
        if not len(free):
            break
        chosen.append(int(free[0]))
        nearest = np.maximum(nearest, points @ points[chosen[-1]])
        nearest[chosen[-1]] = 1
    return points[chosen]


def deal(vectors: DataFrame, medoids: np.ndarray, overlap: int) -> DataFrame:
    """``vec_id, weight, embedding, shards``: each vector with its nearest shards, in order of number."""

    def assign(parts):
        for part in parts:
            near = np.argsort(-(matrix(part["embedding"]) @ medoids.T), axis=1, kind="stable")[:, :overlap].astype(np.int32)
            near.sort(axis=1)
            shards = pa.FixedSizeListArray.from_arrays(pa.array(near.ravel()), near.shape[1]).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*part.columns, shards], [*part.schema.names, "shards"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("vec_id", "weight", "embedding").mapInArrow(assign, f"vec_id long, weight long, embedding {kind}, shards array<int>")


def tasks(dealt: DataFrame) -> DataFrame:
    """One row per vector and task. A shard too large for one task is cut into blocks by a hash.

    Then every two blocks meet in one task, so no pair is missed and no task grows with the shard.
    """
    member = dealt.select("*", F.explode("shards").alias("shard"))
    blocks = member.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (
        member.join(blocks, "shard")
        .withColumn("block", block)
        .select("*", other)
        .withColumn("task", F.struct("shard", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
        .drop("blocks", "other")
    )


def prune(points: np.ndarray) -> np.ndarray:
    """Links per point, -1 where fewer: up to ``DEGREE`` near and a few far ones, then the ways back.

    A candidate goes when a chosen neighbour is nearer to it, by the factor ``DETOUR``, than the point is.
    """
    n = len(points)
    near, random = min(NEAR, n - 1), np.random.default_rng(n)
    links = np.full((n, DEGREE), -1, np.int32)
    for low in range(0, n, QUERIES if near else n):
        own = np.arange(low, min(low + QUERIES, n))
        if not near:
            break
        cosines = points[own] @ points.T
        cosines[np.arange(len(own)), own] = -2
        found = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        found = np.concatenate([found, random.integers(0, n, (len(own), FAR))], axis=1)
        away = 1 - np.take_along_axis(cosines, found, axis=1)
        order = np.argsort(away, axis=1, kind="stable")
        found, away = np.take_along_axis(found, order, axis=1), np.take_along_axis(away, order, axis=1)
        between = 1 - np.einsum("qid,qjd->qij", points[found], points[found])
        free = found != own[:, None]
        row = np.arange(len(own))
        for k in range(DEGREE):
            best = free.argmax(axis=1)
            some = free[row, best]
            links[own, k] = np.where(some, found[row, best], -1)
            free &= ~(some[:, None] & (DETOUR * between[row, best] <= away))
            free[row, best] = False
    return np.concatenate([links, *(way_back(points, links[:, k]) for k in range(RETURNS) if near)], axis=1)


def way_back(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Two more links per point that lead from each target back to all points linked to it.

    Some points are nobody's nearest, while others are near to very many. So a target links only to
    the nearest of its points, which links to the next, and so on: lists stay short.
    """
    own = np.flatnonzero(to >= 0)
    if not len(own):
        return np.full((len(points), 2), -1, np.int32)
    cosines = np.einsum("nd,nd->n", points[own], points[to[own]])
    own = own[np.lexsort((-cosines, to[own]))]
    first = np.append(True, to[own][1:] != to[own][:-1])
    back = np.full((len(points), 2), -1, np.int32)
    back[to[own[first]], 0] = own[first]
    back[own[:-1][~first[1:]], 1] = own[1:][~first[1:]]
    return back


def build_graph(members: DataFrame) -> DataFrame:
    """``vec_id, links``: the pruned lists of every task, united per vector."""

    def build(part):
        ids = part["vec_id"].combine_chunks().to_numpy()
        links = prune(matrix(part["embedding"].combine_chunks()))
        lists = [ids[own[own >= 0]] for own in links]
        return pa.table({"vec_id": ids, "links": pa.array(lists, pa.list_(pa.int64()))})

    lists = members.select("task", "vec_id", "embedding").groupBy("task").applyInArrow(build, "vec_id long, links array<long>")
    return lists.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"))


def walk(points: np.ndarray, links: np.ndarray, start: int, queries: np.ndarray) -> np.ndarray:
    """The places a greedy search for each query ends at: its best ``BEAM`` vectors."""
    beam = np.full((len(queries), BEAM), -1)
    beam[:, 0], beam[:, 1] = start, queries
    beam[queries == start, 1] = -1
    score = np.where(beam >= 0, np.einsum("qd,qbd->qb", points[queries], points[beam]), -2.0)
    done = beam < 0
    row = np.arange(len(queries))
    while not done.all():
        best = np.where(done, -3, score).argmax(axis=1)
        active = ~done[row, best]
        done[row, best] = True
        new = np.where(active[:, None], links[beam[row, best]], -1)
        new[(new[:, :, None] == beam[:, None, :]).any(axis=2)] = -1
        own = np.where(new >= 0, np.einsum("qd,qbd->qb", points[queries], points[new]), -2.0)
        beam, score = np.concatenate([beam, new], axis=1), np.concatenate([score, own], axis=1)
        done = np.concatenate([done, new < 0], axis=1)
        keep = np.argsort(-score, axis=1, kind="stable")[:, :BEAM]
        beam, score, done = (np.take_along_axis(x, keep, axis=1) for x in (beam, score, done))
    return beam


def search(points: np.ndarray, links: np.ndarray, cosine: float) -> np.ndarray:
    """Table of the pairs with at least this cosine that the searches for all points find."""
    n = len(points)
    found = np.zeros((n, n), bool)
    start = int((points @ points.mean(axis=0)).argmax())
    for low in range(0, n, QUERIES):
        queries = np.arange(low, min(low + QUERIES, n))
        beam = walk(points, links, start, queries)
        seen = np.zeros((len(queries), n), bool)
        row, place = np.nonzero(beam >= 0)
        codes = np.unique(row * n + beam[row, place])
        while len(codes):
            row, place = np.divmod(codes, n)
            seen[row, place] = True
            own = np.zeros(len(codes))
            for at in range(0, len(codes), 1 << 16):
                some = slice(at, at + (1 << 16))
                own[some] = np.einsum("nd,nd->n", points[queries[row[some]]], points[place[some]])
            found[queries[row], place] = own >= cosine
            row, place = row[own >= cosine - SLACK], place[own >= cosine - SLACK]
            fresh = np.zeros_like(seen)
            for k in range(links.shape[1]):
                onward = links[place, k]
                fresh[row[onward >= 0], onward[onward >= 0]] = True
            codes = np.flatnonzero(fresh & ~seen)
    found |= found.T
    np.fill_diagonal(found, False)
    return found


def lowest_reached(found: np.ndarray) -> np.ndarray:
    """For each row the first row that links lead to."""
    label = np.arange(len(found))
    while True:
        lower = np.minimum(label, np.where(found, label, len(label)).min(axis=1, initial=len(label)))
        if (lower == label).all():
            return label
        label = lower


def find_links(members: DataFrame, graph: DataFrame, cosine: float) -> DataFrame:
    """``vec_id, n_links, reached`` from each task, for vectors with a link there.

    Two vectors can share several shards; their link counts in the first, and there in the task of
    their two blocks. ``n_links`` adds the weights of the linked vectors.
    """

    def look(part):
        part = part.sort_by("vec_id").combine_chunks()
        ids, weight, block = (part[c].to_numpy() for c in ("vec_id", "weight", "block"))
        shard = part["task"][0].as_py()
        points = matrix(part["embedding"].combine_chunks())
        lists = part["links"].combine_chunks()
        width = max(1, int(np.diff(lists.offsets.to_numpy()).max()))
        links = np.full((len(ids), width), -1, np.int64)
        owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        target = lists.flatten().to_numpy()
        place = np.minimum(np.searchsorted(ids, target), len(ids) - 1)
        slot = np.arange(len(target)) - (lists.offsets.to_numpy() - lists.offsets[0].as_py())[owner]
        links[owner, slot] = np.where(ids[place] == target, place, -1)
        found = search(points, links, cosine)
        if shard["low"] != shard["high"]:
            found &= block[:, None] != block[None, :]
        shards = np.stack(part["shards"].to_pylist())
        for earlier in np.unique(shards[shards < shard["shard"]]):
            both = np.flatnonzero((shards == earlier).any(axis=1))
            found[np.ix_(both, both)] = False
        some = np.flatnonzero(found.any(axis=1))
        return pa.table({"vec_id": ids[some], "n_links": (found[some] @ weight).astype(np.int64), "reached": ids[lowest_reached(found)[some]]})

    return members.join(graph, "vec_id").groupBy("task").applyInArrow(look, "vec_id long, n_links long, reached long")


def recall(vectors: DataFrame, links: DataFrame, cosine: float) -> float:
    """Share of the links of ``AUDIT_ROWS`` vectors that ``links`` has, against all vectors."""
    audited = vectors.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(AUDIT_ROWS).select("vec_id", "embedding").toArrow()
    ids, points = audited["vec_id"].to_numpy(), matrix(audited["embedding"].combine_chunks())

    def compare(parts):
        for part in parts:
            near = (matrix(part["embedding"]) @ points.T >= cosine) & (part["vec_id"].to_numpy()[:, None] != ids)
            yield pa.RecordBatch.from_arrays([pa.array([int(part["weight"].to_numpy() @ near.sum(axis=1))])], ["n"])

    true = vectors.select("vec_id", "weight", "embedding").mapInArrow(compare, "n long").agg(F.sum("n")).first()[0]
    have = links.where(F.col("vec_id").isin(ids.tolist())).agg(F.sum("n_links")).first()[0]
    return (have or 0) / true if true else 1.0


def near_duplicates(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors``.

    Vectors that are null, zero, hold null or non-finite values or have an uncommon length link with
    nothing. Equal vectors are searched for once and count as links of each other.
    """
    rows = vectors.select("vec_id", "embedding")
    good = usable(rows)
    groups = good.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("weight"))
    distinct = stored(groups.select(F.col("first").alias("vec_id"), "weight", "embedding"), "vectors")
    total = distinct.count()
    links = distinct.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("reached")).limit(0)
    if total:
        medoids = pick_medoids(distinct, total)
        for overlap in range(min(OVERLAP, len(medoids)), len(medoids) + 1):
            members = stored(tasks(deal(distinct, medoids, overlap)), "shards")
            links = stored(find_links(members, build_graph(members), cosine), "vector-links")
            if recall(distinct, links, cosine) >= MIN_RECALL:
                break
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(links.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))
    lowest = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    reached = roots.join(lowest, "root").select(F.col("node").alias("vec_id"), "component_id")
    linked = distinct.join(counts, "vec_id", "left").join(reached, "vec_id", "left")
    found = linked.select(
        "embedding", (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).where("n_links > 0")
    return rows.join(found, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every vector in the folder ``root``; ``kept`` marks one per group."""
    found = near_duplicates(tables.read(spark, root, "embeddings", "vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
