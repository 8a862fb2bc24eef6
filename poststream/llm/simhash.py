"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Distinct fingerprints are compared by the generalised pigeonhole principle. The 64 bits are split
into partitions, correlated bits together, and each partition gets its own distance threshold: if
the thresholds plus one add up to the allowed distance plus one, two fingerprints within that
distance agree in some partition up to its threshold. Dynamic programming picks the thresholds
with the fewest expected candidates. Candidates share a bucket and are verified on all bits.
"""

from __future__ import annotations

from itertools import chain, combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from poststream.llm import tables
from poststream.llm.components import connected_components
from poststream.llm.words import as_bytes
from poststream.session import stored

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Shingle hashes whose bits are counted at once: 64 bytes each.
BLOCK = 1 << 17


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64)


def fingerprints_of(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """One fingerprint per text: the bits set in more than half of its shingles' hashes."""
    counts = np.zeros((len(texts), BITS), np.int64)
    totals = np.zeros(len(texts), np.int64)

    def add(first: int, sizes: list[int], parts: list) -> None:
        if not sum(sizes):
            return
        hashes = np.fromiter(chain.from_iterable(parts), np.uint64, sum(sizes))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ends = np.cumsum(sizes)
        for i, (start, end) in enumerate(zip(ends - sizes, ends, strict=True), first):
            counts[i] = bits[start:end].sum(axis=0, dtype=np.int64)

    first, sizes, parts = 0, [], []
    for i, text in enumerate(texts):
        words = text.translate(LOWER).split()
        if len(words) <= shingle_words:
            shingles = [b" ".join(words)] if words else []
        else:
            shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
        totals[i] = max(min(1, len(words)), len(words) - shingle_words + 1)
        hashes = map(xxh64_intdigest, shingles, repeat(SEED))
        if totals[i] > BLOCK:
            add(first, sizes, parts)
            for left in range(0, totals[i], BLOCK):
                n = min(BLOCK, totals[i] - left)
                counts[i] += bit_counts(np.fromiter(hashes, np.uint64, n))
            first, sizes, parts = i + 1, [], []
            continue
        sizes.append(int(totals[i]))
        parts.append(hashes)
        if sum(sizes) > BLOCK or len(sizes) > 4096:
            add(first, sizes, parts)
            first, sizes, parts = i + 1, [], []
    add(first, sizes, parts)
    return np.packbits(2 * counts > totals[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) for every row.

    Words keep all but ASCII case; a text with fewer words than a shingle is one shingle, and a
    null or blank text has fingerprint 0.
    """

    def hashed(parts):
        for part in parts:
            found = fingerprints_of(as_bytes(part["text"]), shingle_words).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found)], ["doc_id", "fingerprint"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def bit_statistics(distinct: DataFrame) -> np.ndarray:
    """For each pair of bits the share of fingerprints that have both: a 64 x 64 table."""

    def together(parts):
        total, rows = np.zeros((BITS, BITS)), 0
        for part in parts:
            values = part["fingerprint"].to_numpy().astype("<u8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
            total, rows = total + bits.T @ bits, rows + len(bits)
        cell = np.arange(BITS * BITS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(np.append(total.ravel(), rows))], ["cell", "n"])

    sums = distinct.select("fingerprint").mapInArrow(together, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    found = np.zeros(BITS * BITS + 1)
    for row in sums.collect():
        found[row.cell] = row.n
    return np.append(found[:-1] / max(1, found[-1]), found[-1])


def partition_bits(both: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in ``parts`` near-equal groups; each group takes the bits most correlated with it."""
    ones = np.diag(both)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-12))
    related = np.abs((both - np.outer(ones, ones)) / np.outer(spread, spread))
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        size = len(free) // left
        group = [max(free, key=lambda b: (related[b, sorted(free)].sum(), -b))]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (related[b, group].sum(), -b)))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def choose_thresholds(groups: list[list[int]], ones: np.ndarray, rows: float, distance: int) -> list[int]:
    """A threshold per group, -1 for unused, with the least expected work.

    The expected candidates come from how often two fingerprints differ in each bit; probing a
    group up to ``t`` bits also costs a key per combination of flipped bits.
    """
    best = {0: (0.0, [])}
    for group in groups:
        near = np.zeros(distance + 1)
        near[0] = 1.0
        for bit in group:
            differs = 2 * ones[bit] * (1 - ones[bit])
            near = near * (1 - differs) + np.append(0, near[:-1]) * differs
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, distance - used + 1):
                keys = sum(comb(len(group), k) for k in range(t + 1))
                own = cost + (rows * keys + rows * rows * near[: t + 1].sum() if t >= 0 else 0)
                if used + t + 1 not in following or own < following[used + t + 1][0]:
                    following[used + t + 1] = (own, [*chosen, t])
        best = following
    return best[distance + 1][1]


def flips(bits: list[int], most: int, least: int = 0) -> list[int]:
    """Signed masks that flip between ``least`` and ``most`` of the given bits."""
    masks = (sum(1 << b for b in some) for k in range(least, most + 1) for some in combinations(bits, k))
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def near(value: Column, masks: list[int]) -> Column:
    return F.transform(F.array(*map(F.lit, masks)), lambda mask: value.bitwiseXOR(mask)) if len(masks) > 1 else F.array(value.bitwiseXOR(masks[0]))


def bucket_keys(values: Column, part: int, group: list[int], exact: bool) -> Column:
    """The bucket of each value in one partition: its bits in ``group``."""
    mask = F.lit(flips(group, len(group), len(group))[0])
    return F.transform(
        values, lambda v: F.struct(F.lit(part).alias("part"), v.bitwiseAND(mask).alias("key"), F.lit(exact).alias("exact"))
    )


def links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect exactly the fingerprints within ``distance`` bits of each other.

    In an ordinary bucket every pair is verified. Where a bucket holds so many fingerprints that its
    pairs outnumber the values around them, each is instead linked through those values: two are
    within the distance just if some value lies within half of it from one and the rest from the
    other. That needs no pairs and loses no link, so a large group of near copies stays linear.
    """
    stats = bit_statistics(distinct)
    both, rows = stats[:-1].reshape(BITS, BITS), stats[-1]
    groups = partition_bits(both, distance + 1)
    thresholds = choose_thresholds(groups, np.diag(both), rows, distance)
    value = F.col("fingerprint")
    keys = []
    for i, (group, threshold) in enumerate(zip(groups, thresholds, strict=True)):
        if threshold >= 0:
            keys.append(bucket_keys(F.array(value), i, group, exact=True))
        if threshold > 0:
            keys.append(bucket_keys(near(value, flips(group, threshold, 1)), i, group, exact=False))
    placed = distinct.select("fingerprint", F.explode(F.concat(*keys)).alias("at")).select("fingerprint", "at.*")
    sizes = placed.groupBy("part", "key").agg(F.count("*").alias("n"), F.max("exact").alias("held")).where("n > 1 and held")
    shared = stored(placed.join(sizes, ["part", "key"]), "buckets")
    around = 2 * sum(comb(BITS, k) for k in range((distance + 1) // 2 + 1))
    small = shared.where(F.col("n") <= around)
    one = small.where("exact").select("part", "key", F.col("fingerprint").alias("a"))
    other = small.select("part", "key", "exact", F.col("fingerprint").alias("b"))
    pairs = one.join(other, ["part", "key"]).where("a < b or (a > b and not exact)")
    pairs = pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).select("a", "b")
    crowded = shared.where(F.col("n") > around).select("fingerprint").distinct()
    return pairs.union(links_through_values(crowded, distance))


def links_through_values(distinct: DataFrame, distance: int) -> DataFrame:
    """The same links for fingerprints in crowded buckets, each to one other per value near both."""
    bits = list(range(BITS))
    inner = near(F.col("fingerprint"), flips(bits, distance // 2))
    placed = distinct.select("fingerprint", F.explode(inner).alias("value"), F.lit(True).alias("inner"))
    if distance % 2:
        outer = near(F.col("fingerprint"), flips(bits, distance // 2 + 1, distance // 2 + 1))
        placed = placed.union(distinct.select("fingerprint", F.explode(outer), F.lit(False)))
    middle = placed.where("inner").groupBy("value").agg(F.min("fingerprint").alias("a"))
    return placed.join(middle, "value").where("a != fingerprint").select("a", F.col("fingerprint").alias("b")).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits, and
    ``component_id`` is the smallest id reached over links. Equal fingerprints are compared once.
    """
    marked = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(links(distinct.select("fingerprint"), distance)).select(F.col("node").alias("fingerprint"), "root")
    rooted = distinct.join(groups, "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and group of near copies of every document in the folder ``root``."""
    found = near_duplicates(tables.read(spark, root, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
