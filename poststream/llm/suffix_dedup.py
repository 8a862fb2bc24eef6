"""Removing byte strings that stand more than once in the corpus, by sorting suffixes.

Only suffixes that can begin a repeated string are sorted. Every window of ``length`` bytes is
stood for by one short gram inside it, chosen by content, and only windows whose gram occurs
elsewhere go on. Their suffixes are sorted gram by gram: a multikey sort orders them to a shallow
depth, eight bytes at a time, and drops those already alone; groups that still agree there have
long common prefixes, and blind tries order these.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from poststream.llm import tables
from poststream.llm.words import as_bytes, combine, inside, sliding
from poststream.session import stored

LENGTH = 200
GRAM = 48
SHALLOW = 32
# Bytes hashed at once; longer texts are cut into overlapping parts.
BLOCK = 1 << 20
# Grams in more texts than this are not sorted in one task: their windows are counted by hash.
CROWDED = 5000
CONTEXTS = "gram long, doc_id long, start long, n long, context binary"


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts like them."""
    return np.ndarray(max(0, len(data) - 7), ">u8", data, strides=(1,)).astype(np.uint64)


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position, by doubling from eight."""
    hashes = combine(eight_bytes(data), np.uint64(length))
    size = 8
    while 2 * size <= length:
        hashes = combine(hashes[:-size], hashes[size:])
        size *= 2
    return combine(hashes[: len(hashes) - (length - size)], hashes[length - size :]) if size < length else hashes


def parts_of(texts: list[bytes], length: int):
    """Groups of ``(text number, offset, bytes)`` of about a block that hold every window once."""
    group, size = [], 0
    for i, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - length + 1), BLOCK):
            part = text[offset : offset + BLOCK + length - 1]
            if len(part) < length:
                continue
            group.append((i, offset, part))
            size += len(part)
            if size >= BLOCK:
                yield group
                group, size = [], 0
    if group:
        yield group


def window_grams(data: bytes, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the windows in joined parts, the gram that stands for each, and all grams."""
    grams = gram_hashes(np.frombuffer(data, np.uint8), GRAM)
    return np.flatnonzero(inside(offsets, length)), sliding(grams, length - GRAM + 1, np.minimum), grams


def chosen_places(starts: np.ndarray, least: np.ndarray, grams: np.ndarray, length: int) -> np.ndarray:
    """Positions of the grams that stand for a window, each once."""
    width = length - GRAM + 1
    chosen = np.zeros(len(least) + 2 * (width - 1), np.uint64)
    chosen[starts + width - 1] = least[starts]
    return np.flatnonzero(sliding(chosen, width, np.maximum) == grams)


def first_level(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id, n_bytes, text_hash, grams, twice``: chosen grams, and those a text holds twice."""

    def choose(batches):
        for part in batches:
            texts = as_bytes(part["text"])
            found: list[list[np.ndarray]] = [[] for _ in texts]
            for group in parts_of(texts, length):
                offsets = np.cumsum([0, *(len(data) for _, _, data in group)])
                starts, least, all_grams = window_grams(b"".join(data for _, _, data in group), offsets, length)
                places = chosen_places(starts, least, all_grams, length)
                grams = all_grams[places]
                ends = np.searchsorted(places, offsets)
                for (i, _, _), a, b in zip(group, ends[:-1], ends[1:], strict=True):
                    found[i].append(grams[a:b])
            grams, twice = [], []
            for own in found:
                values, counts = np.unique(np.concatenate(own) if own else np.zeros(0, np.uint64), return_counts=True)
                grams.append(values.astype(np.int64))
                twice.append(values[counts > 1].astype(np.int64))
            hashes = np.array([xxh3_64_intdigest(text) for text in texts], np.uint64).astype(np.int64)
            columns = [part["doc_id"], pa.array([*map(len, texts)], pa.int64()), pa.array(hashes), pa.array(grams, pa.list_(pa.int64())), pa.array(twice, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "text_hash", "grams", "twice"])

    return documents.mapInArrow(choose, "doc_id long, n_bytes long, text_hash long, grams array<long>, twice array<long>")


def contexts(candidates: DataFrame, length: int) -> DataFrame:
    """Runs of ``n`` neighbouring windows with one repeated gram, with all their bytes.

    Windows of crowded grams come one by one instead, with their own hash and no bytes.
    """

    def cut(batches):
        for part in batches:
            for text, doc_id, grams, crowded in zip(as_bytes(part["text"]), *(part[c].to_pylist() for c in ("doc_id", "grams", "crowded")), strict=True):
                known = np.array(grams, np.int64).astype(np.uint64)
                many = np.array(crowded, np.int64).astype(np.uint64)
                for _, offset, data in chain.from_iterable(parts_of([text], length)):
                    starts, least, _ = window_grams(data, np.array([0, len(data)]), length)
                    starts = starts[np.isin(least[starts], known)]
                    if not len(starts):
                        continue
                    hot = np.isin(least[starts], many)
                    alone = starts[hot]
                    hashes = gram_hashes(np.frombuffer(data, np.uint8), length)[alone].astype(np.int64)
                    starts = starts[~hot]
                    first = np.flatnonzero(np.append(True, (np.diff(starts) != 1) | (np.diff(least[starts]) != 0))) if len(starts) else starts
                    sizes = np.diff(np.append(first, len(starts)))
                    begin = starts[first]
                    columns = [
                        pa.array(np.append(least[begin].astype(np.int64), hashes)),
                        pa.array(np.full(len(begin) + len(alone), doc_id, np.int64)),
                        pa.array(np.append(begin, alone) + offset),
                        pa.array(np.append(sizes, np.ones(len(alone), np.int64))),
                        pa.array([data[b : b + n + length - 1] for b, n in zip(begin.tolist(), sizes.tolist(), strict=True)] + [None] * len(alone), pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in CONTEXTS.split(", ")])

    return candidates.select("doc_id", "text", "grams", "crowded").mapInArrow(cut, CONTEXTS)


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """True for each start whose ``length`` bytes equal those of another start in its group."""
    out = np.zeros(len(starts), bool)
    eight = eight_bytes(data)
    left = np.arange(len(starts))
    for depth in range(0, min(SHALLOW, length - 7), 8):
        order = np.lexsort((eight[starts[left] + depth], groups))
        left, groups = left[order], groups[order]
        keys = eight[starts[left] + depth]
        same = (keys[1:] == keys[:-1]) & (groups[1:] == groups[:-1])
        number = np.cumsum(np.append(0, ~same))[: len(left)]
        more = np.append(same, False) | np.append(False, same) if len(left) else np.zeros(0, bool)
        left, groups = left[more], number[more]
        if not len(left):
            return out
    rest = np.lib.stride_tricks.sliding_window_view(data, length)
    return blind_tries(rest, starts, left, groups, out)


def blind_tries(strings: np.ndarray, starts: np.ndarray, left: np.ndarray, groups: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Order groups of suffixes with a long common prefix; all groups grow their tries together.

    The first suffix of a group is a path of the trie. Each other one is compared with it once: it
    equals it, or branches off at some depth with some byte. Those that branch off alike form a
    group of the next round.
    """
    while len(left):
        first = np.searchsorted(groups, groups)
        branch = np.zeros(len(left), np.int64)
        for low in range(0, len(left), 1 << 14):
            rows = slice(low, low + (1 << 14))
            own, path = strings[starts[left[rows]]], strings[starts[left[first[rows]]]]
            differs = own != path
            depth = differs.argmax(axis=1)
            at = np.arange(len(own))
            branch[rows] = np.where(differs[at, depth], 1 + depth * 256 + own[at, depth], 0)
        equal = branch == 0
        leaders = first == np.arange(len(left))
        found = equal & ~leaders
        out[left[found]] = True
        out[left[first[found]]] = True
        left, groups, branch = left[~equal], groups[~equal], branch[~equal]
        order = np.lexsort((branch, groups))
        left, groups, branch = left[order], groups[order], branch[order]
        same = (groups[1:] == groups[:-1]) & (branch[1:] == branch[:-1])
        number = np.cumsum(np.append(0, ~same))[: len(left)]
        more = np.append(same, False) | np.append(False, same) if len(left) else np.zeros(0, bool)
        left, groups = left[more], number[more]
    return out


def sort_contexts(rows: list[tuple], length: int) -> pa.RecordBatch:
    """Runs ``doc_id, start, n`` of the windows in ``rows`` that also stand elsewhere."""
    data = np.frombuffer(b"".join(row[4] for row in rows), np.uint8)
    counts = np.array([row[3] for row in rows])
    begin = np.cumsum([0, *(len(row[4]) for row in rows)])[:-1]
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    grams = np.repeat(np.array([row[0] for row in rows]), counts)
    found = np.flatnonzero(repeated_suffixes(data, np.repeat(begin, counts) + within, grams, length))
    run = np.repeat(np.arange(len(rows)), counts)[found]
    new = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(run) != 0))) if len(found) else found
    ids, starts = np.array([row[1] for row in rows]), np.array([row[2] for row in rows])
    columns = [ids[run[new]], starts[run[new]] + within[found[new]], np.diff(np.append(new, len(found)))]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n"])


def repeated_runs(found: DataFrame, length: int) -> DataFrame:
    """``doc_id, start, n``: runs of ``n`` windows from ``start`` on that also stand elsewhere."""

    def sort(batches):
        rows: list[tuple] = []
        size = 0
        for part in batches:
            for row in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if size > BLOCK and row[0] != rows[-1][0]:
                    yield sort_contexts(rows, length)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4])
        if rows:
            yield sort_contexts(rows, length)

    sorted_runs = found.where("context is not null").repartition("gram").sortWithinPartitions("gram").mapInArrow(sort, "doc_id long, start long, n long")
    single = found.where("context is null").select("gram", "doc_id", "start", "n")
    again = single.groupBy("gram").count().where("count > 1").select("gram")
    return sorted_runs.union(single.join(again, "gram").select("doc_id", "start", "n"))


def repeats(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id, all_repeated, runs`` for documents that hold a repeated string."""
    level = stored(first_level(documents, length), "grams")
    texts = level.where(F.col("n_bytes") >= length).groupBy("text_hash", "n_bytes").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    copied = level.join(texts.where("copies > 1"), ["text_hash", "n_bytes"]).select("doc_id", F.lit(True).alias("all_repeated"))
    grams = level.select("text_hash", F.explode("grams").alias("gram"))
    spread = grams.groupBy("gram").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high"), F.count("*").alias("n"))
    shared = spread.where("low != high").select("gram", (F.col("n") > CROWDED).alias("many"))
    inner = level.select(F.explode("twice").alias("gram"), F.lit(False).alias("many"))
    shared = shared.union(inner).groupBy("gram").agg(F.max("many").alias("many"))
    kept = grams.join(shared, "gram").groupBy("text_hash").agg(
        F.collect_set("gram").alias("grams"), F.collect_set(F.when(F.col("many"), F.col("gram"))).alias("crowded")
    )
    chosen = texts.join(kept, "text_hash").groupBy(F.col("first_id").alias("doc_id")).agg(
        F.flatten(F.collect_list("grams")).alias("grams"), F.flatten(F.collect_list("crowded")).alias("crowded")
    )
    found = stored(contexts(documents.join(chosen, "doc_id"), length), "contexts")
    runs = repeated_runs(found, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return copied.distinct().join(runs, "doc_id", "full").select("doc_id", "all_repeated", F.col("runs.start").alias("starts"), F.col("runs.n").alias("counts"))


def without_repeated_bytes(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row, texts taken as UTF-8 bytes.

    A byte is removed if a string of ``length`` bytes around it begins anywhere else too, in the same
    document or another, judged on the texts as given; all copies go. ``n_spans`` counts the removed
    runs and ``kept`` holds the other bytes, which may end amid a character. Null texts are empty;
    texts shorter than ``length`` and rows without an id stay whole.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def remove(batches):
        for part in batches:
            out = []
            for text, whole, starts, counts in zip(as_bytes(part["text"]), part["all_repeated"].to_pylist(), part["starts"], part["counts"], strict=True):
                gone = np.full(len(text), bool(whole))
                if not whole and starts.is_valid:
                    change = np.zeros(len(text) + 1, np.int64)
                    begin, n = starts.values.to_numpy(), counts.values.to_numpy()
                    np.add.at(change, np.minimum(begin, len(text)), 1)
                    np.add.at(change, np.minimum(begin + n + length - 1, len(text)), -1)
                    gone = np.cumsum(change[:-1]) > 0
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                removed = int(np.count_nonzero(gone))
                out.append((len(text), removed, spans, np.frombuffer(text, np.uint8)[~gone].tobytes() if removed else text))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)] if out else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = rows.join(repeats(rows, length), "doc_id", "left").select("doc_id", "text", "all_repeated", "starts", "counts")
    return found.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def byte_removal_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed from every document in the folder ``root``, and a digest of what is kept."""
    found = without_repeated_bytes(tables.read(spark, root, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
