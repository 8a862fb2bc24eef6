"""Nearest vectors by inner product, found in balanced posting lists.

Centroids come from a sample that is halved again and again, so that each stands for equally many
vectors. Every vector goes into the list of its nearest centroid, and one near a boundary into a few
more. A query walks a graph of the centroids, which every task holds in memory, and reads the lists
whose centroid is not much farther than the nearest one. How much is measured: some queries are
compared with all vectors, and the ratio of distances is the one that reaches their neighbours.

Inner products become distances by one more dimension, in which every vector reaches the same length.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poststream.llm import tables
from poststream.session import stored

NEIGHBOURS = 20
# Distinct vectors per list aimed at, vectors the centroids are fitted on, and the fewest of these per centroid.
LIST_ROWS, SAMPLE_ROWS, SAMPLE_PER_LIST = 400, 20_000, 20
# Queries that are held in memory together, and parts into which the vectors they read are dealt.
QUERY_ROWS, PARTS = 16_384, 16
# A vector enters up to so many lists, none farther than its nearest by more than this factor.
COPIES, BOUNDARY = 4, 1.2
LINKS = 16
# Queries compared with all vectors, and the share of their neighbours that the lists read must hold.
AUDIT_QUERIES, MIN_RECALL = 200, 0.97
BATCH = 256


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows that take part: with an id, and a vector that is finite and not zero."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(finite & F.exists("embedding", lambda c: c != 0) & F.col("vec_id").isNotNull()).select("vec_id", "embedding")


def halved(points: np.ndarray, parts: int) -> np.ndarray:
    """Centres of ``parts`` groups of nearly equal size, each split across the line between two far ends."""
    if parts == 1:
        return points.mean(axis=0, keepdims=True)
    centre = points.mean(axis=0)
    one = points[np.square(points - centre).sum(axis=1).argmax()]
    other = points[np.square(points - one).sum(axis=1).argmax()]
    for _ in range(4):
        nearer = np.square(points - one).sum(axis=1) <= np.square(points - other).sum(axis=1)
        if nearer.all() or not nearer.any():
            break
        one, other = points[nearer].mean(axis=0), points[~nearer].mean(axis=0)
    order = np.argsort(points @ (other - one), kind="stable")
    left = parts // 2
    cut = len(points) * left // parts
    return np.concatenate([halved(points[order[:cut]], left), halved(points[order[cut:]], parts - left)])


@dataclass
class Centroids:
    """Centres of the lists in the lifted space, linked to their nearest ones and to some far ones."""

    longest: float
    points: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, lists: int) -> Centroids:
        found = cls(longest, np.zeros((0, 0)), np.zeros((0, 0), int))
        points = np.unique(halved(found.lift(sample), lists), axis=0)
        blocks = [distances(points[low : low + BATCH], points) for low in range(0, len(points), BATCH)]
        near = [np.argsort(away, axis=1, kind="stable")[:, : LINKS + 1] for away in blocks]
        far = np.random.default_rng(len(points)).integers(0, len(points), (len(points), LINKS // 4))
        return cls(longest, points, np.concatenate([np.concatenate(near), far], axis=1))

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors over the greatest length, with one more entry that brings each to length 1."""
        vectors = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - np.square(vectors).sum(axis=1, keepdims=True)))
        return np.concatenate([vectors, rest], axis=1)

    def lift_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Queries at length 1: the largest inner products are then the shortest distances."""
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return np.pad(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), ((0, 0), (0, 1)))

    def within(self, lifted: np.ndarray, ratio: float) -> np.ndarray:
        """Distances to the centroids at most ``ratio`` times as far as the nearest; infinite for all others.

        The walk starts at a few centroids and goes on from every one that is within the ratio so far.
        """
        away = np.full((len(lifted), len(self.points)), np.inf)
        done = np.zeros(away.shape, bool)
        starts = np.arange(0, len(self.points), max(1, int(len(self.points) ** 0.5)))
        away[:, starts] = distances(lifted, self.points[starts])
        while True:
            bound = away.min(axis=1, keepdims=True) * ratio**2
            row, place = np.nonzero((away <= bound) & ~done)
            if not len(row):
                return np.sqrt(np.where(away <= bound, away, np.inf))
            done[row, place] = True
            fresh = np.zeros(away.shape, bool)
            for link in self.links.T:
                fresh[row, link[place]] = True
            row, place = np.nonzero(fresh & np.isinf(away))
            for low in range(0, len(row), 1 << 16):
                r, p = row[low : low + (1 << 16)], place[low : low + (1 << 16)]
                away[r, p] = np.square(lifted[r] - self.points[p]).sum(axis=1)

    def lists_of(self, lifted: np.ndarray) -> np.ndarray:
        """Lists of each vector, nearest first and -1 where fewer.

        A list is left out when its centroid is nearer to one already chosen than to the vector.
        """
        away = self.within(lifted, BOUNDARY)
        chosen = np.full((len(lifted), COPIES), -1, np.int32)
        row = np.arange(len(lifted))
        for k in range(COPIES):
            best = away.argmin(axis=1)
            some = np.isfinite(away[row, best])
            chosen[some, k] = best[some]
            between = np.sqrt(distances(self.points[best], self.points))
            away[some[:, None] & (between <= away)] = np.inf
            away[row, best] = np.inf
        return chosen


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all rows."""
    squares = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)
    return np.maximum(0, squares - 2 * left @ right.T)


def best(scores: np.ndarray, count: int) -> np.ndarray:
    """Marks the ``count`` largest of each row, of equal ones the first."""
    if scores.shape[1] <= count:
        return np.ones(scores.shape, bool)
    last = -np.partition(-scores, count - 1, axis=1)[:, count - 1 : count]
    more, even = scores > last, scores == last
    return more | (even & (np.cumsum(even, axis=1) <= count - more.sum(axis=1, keepdims=True)))


def distinct_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """``point, ids, embedding`` per distinct vector: its ``count`` smallest ids, and the first of these as ``point``.

    More ids cannot be among the ``count`` nearest of any query, as equal vectors rank by id.
    """
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    kept = vectors.distinct().withColumn("place", first).where(F.col("place") <= count)
    return kept.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).select(F.col("ids")[0].alias("point"), "ids", "embedding")


def needed_ratio(points: DataFrame, queries: DataFrame, centroids: Centroids, count: int) -> float:
    """The ratio of distances within which lists hold enough of the true neighbours of some queries."""
    audited = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDIT_QUERIES).toArrow().combine_chunks()
    if not audited.num_rows:
        return 1.0
    asked = matrix(audited["embedding"].combine_chunks())

    def compare(parts):
        for part in parts:
            if part.num_rows:
                own = matrix(part["embedding"])
                scores = asked @ own.T
                row, place = np.nonzero(best(scores, count))
                columns = [pa.array(row), pa.array(scores[row, place]), part["point"].take(pa.array(place)), part["embedding"].take(pa.array(place))]
                yield pa.RecordBatch.from_arrays(columns, ["query", "score", "point", "embedding"])

    kind = points.schema["embedding"].dataType.simpleString()
    ranked = points.select("point", "embedding").mapInArrow(compare, f"query long, score double, point long, embedding {kind}")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "point"))
    true = ranked.withColumn("place", place).where(F.col("place") <= count).select("query", "embedding").toArrow()
    row, own = true["query"].to_numpy(), matrix(true["embedding"].combine_chunks())
    away = np.sqrt(distances(centroids.lift_queries(asked), centroids.points))
    lists = np.concatenate([centroids.lists_of(centroids.lift(own[low : low + BATCH])) for low in range(0, len(own), BATCH)])
    reached = np.where(lists >= 0, away[row[:, None], lists], np.inf).min(axis=1)
    nearest = np.maximum(away.min(axis=1), 1e-9)
    return float(np.quantile(reached / nearest[row], MIN_RECALL, method="higher")) * (1 + 1e-9)


def _with_lists(rows: DataFrame, centroids: Centroids, choose) -> DataFrame:
    """``rows`` repeated for each list that ``choose(matrix)`` names, as column ``list``."""

    def deal(parts):
        for part in parts:
            for low in range(0, part.num_rows, BATCH):
                some = part.slice(low, BATCH)
                row, lists = choose(matrix(some["embedding"]))
                taken = [column.take(pa.array(row)) for column in some.columns]
                yield pa.RecordBatch.from_arrays([*taken, pa.array(lists.astype(np.int32))], [*some.schema.names, "list"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(deal, f"{schema}, list int")


class Ranking:
    """The nearest vectors so far of some queries, while vectors stream by in order of their ids."""

    def __init__(self, count: int):
        self.count, self.ids, self.queries, self.last = count, [], [], None

    def ask(self, ids: np.ndarray, queries: np.ndarray) -> None:
        self.ids.append(ids)
        self.queries.append(queries)

    def compare(self, ids: np.ndarray, points: np.ndarray) -> None:
        if self.last is None:
            self.ids, self.queries = np.concatenate(self.ids), np.concatenate(self.queries)
            self.scores = np.full((len(self.ids), self.count), -np.inf)
            self.found = np.full(self.scores.shape, -1, np.int64)
        # A vector from several lists comes several times in a row.
        new = np.append(ids[:1] != self.last, ids[1:] != ids[:-1])
        ids, points, self.last = ids[new], points[new], ids[-1]
        for low in range(0, len(self.ids), BATCH):
            some = slice(low, low + BATCH)
            scores = np.concatenate([self.scores[some], self.queries[some] @ points.T], axis=1)
            row, place = np.nonzero(best(scores, self.count))
            earlier = self.found[some][row, np.minimum(place, self.count - 1)]
            found = np.where(place < self.count, earlier, np.append(ids, -1)[np.maximum(place - self.count, -1)])
            self.scores[some], self.found[some] = scores[row, place].reshape(-1, self.count), found.reshape(-1, self.count)

    def result(self) -> pa.RecordBatch:
        row, place = np.nonzero(np.isfinite(self.scores)) if self.last is not None else ([], [])
        columns = [self.ids[row], self.found[row, place], self.scores[row, place]] if len(row) else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "point", "score"])


def _compare(rows: DataFrame, count: int) -> DataFrame:
    """``query_id, point, score``: the best of each part. Rows are queries and vectors of a ``task``, queries first."""

    def compare(parts):
        task, ranking = None, None
        for part in parts:
            tasks, ids, held = (part[c].to_numpy(zero_copy_only=False) for c in ("task", "id", "held"))
            key = 2 * tasks.astype(np.int64) + held
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1), len(key)]
            for low, high in zip(cuts, cuts[1:], strict=False):
                if low == high:
                    continue
                if tasks[low] != task:
                    if ranking:
                        yield ranking.result()
                    task, ranking = tasks[low], Ranking(count)
                act = ranking.compare if held[low] else ranking.ask
                act(ids[low:high], matrix(part["embedding"].slice(low, high - low)))
        if ranking:
            yield ranking.result()

    return rows.mapInArrow(compare, "query_id long, point long, score double")


def _search(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """``query_id, vec_id, score`` of candidates for the nearest, for vectors of one length.

    Queries near each other share a block, and every vector in a list that one of them reads comes to it.
    The vectors of a block are dealt to ``PARTS`` tasks and stream through them, so no task holds a list.
    """
    points = stored(distinct_vectors(vectors, count + 1), "distinct-vectors")
    longest, total = points.agg(F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, c: s + c.cast("double") * c.cast("double")))), F.count("*")).first()
    sample = points.orderBy(F.xxhash64("point"), "point").limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"].combine_chunks()
    lists = max(1, min(ceil(total / LIST_ROWS), len(sample) // SAMPLE_PER_LIST))
    centroids = Centroids.fit(matrix(sample), longest, lists)
    ratio = needed_ratio(points, queries, centroids, count + 1)

    def homes(own):
        found = centroids.lists_of(centroids.lift(own))
        row, place = np.nonzero(found >= 0)
        return row, found[row, place]

    members = stored(_with_lists(points.select("point", "embedding"), centroids, homes), "posting-lists")
    held = np.zeros(len(centroids.points), np.int64)
    for row in members.groupBy("list").count().collect():
        held[row["list"]] = row["count"]

    def probes(own):
        """Lists within the ratio, and the next nearest while they may hold too few different vectors."""
        lifted = centroids.lift_queries(own)
        chosen = np.isfinite(centroids.within(lifted, ratio))
        short = np.flatnonzero(chosen @ held < COPIES * (count + 1))
        order = np.argsort(distances(lifted[short], centroids.points), axis=1, kind="stable")
        enough = np.cumsum(held[order], axis=1) - held[order] >= COPIES * (count + 1)
        chosen[short[:, None], order] |= ~enough
        return np.nonzero(chosen)

    def nearest_list(own):
        return np.arange(len(own)), distances(centroids.lift_queries(own), centroids.points).argmin(axis=1)

    # Centroids are numbered so that near ones follow each other, which makes near queries neighbours here.
    asked = stored(_with_lists(queries, centroids, nearest_list), "queries")
    around = Window.orderBy("list").rowsBetween(Window.unboundedPreceding, -1)
    sizes = asked.groupBy("list").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(around), F.lit(0)))
    block = F.floor((F.col("before") + F.pmod(F.xxhash64("vec_id"), "n")) / QUERY_ROWS).cast("int").alias("block")
    asked = asked.join(sizes, "list").select(block, "vec_id", "embedding")
    reads = _with_lists(asked, centroids, probes).select("block", "list").distinct()
    task = lambda part: (F.col("block") * PARTS + part).cast("int")
    asking = asked.select(F.explode(F.sequence(task(0), task(PARTS - 1))).alias("task"), F.lit(False).alias("held"), F.col("vec_id").alias("id"), "embedding")
    offered = members.join(reads, "list").select(
        task(F.pmod(F.xxhash64("point"), F.lit(PARTS))).alias("task"), F.lit(True).alias("held"), F.col("point").alias("id"), "embedding"
    )
    found = _compare(asking.union(offered).repartition("task").sortWithinPartitions("task", "held", "id"), count + 1)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "point"))
    kept = found.withColumn("place", place).where(F.col("place") <= count + 1)
    return kept.join(points.select("point", "ids"), "point").select("query_id", F.explode("ids").alias("vec_id"), "score")


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` vectors with the largest inner product with each query.

    ``queries`` are rows of ``vectors``; a row is no neighbour of a query with its own id. Equal products rank by ``vec_id``.
    Vectors that are null, zero or hold null or non-finite values and rows without an id take no part.
    Only vectors of one length are compared. Rows with one id count once for a query, with the best of
    their vectors. Every vector is in some list.
    """
    vectors, queries = usable(vectors), usable(queries).distinct()
    found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    for size in sorted(r.size for r in queries.select(F.size("embedding").alias("size")).distinct().collect()):
        same = F.size("embedding") == size
        found = found.union(_search(vectors.where(same), queries.where(same), count).select(*found.columns))
    once = found.where("query_id != vec_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_twentieth(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of each one in the folder ``root`` whose id is divisible by 20."""
    vectors = tables.read(spark, root, "embeddings", "vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
