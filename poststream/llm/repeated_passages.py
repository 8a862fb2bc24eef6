"""Removing passages that an earlier document already holds, found level by level.

A window of words can only be repeated if the shorter windows inside it are. So half-length windows
are compared first, and only those found in different texts are extended to twice their length;
longer repeats are unions of overlapping full windows, so nothing is left to extend after that. At
the first level each full window is stood for by one half-length window inside it, chosen by
content, which equal windows choose alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.llm import tables
from poststream.llm.words import anchors, as_bytes, batches, covered, hash_words, inside, window_hashes
from poststream.session import stored

WINDOW_WORDS = 50


def first_level(documents: DataFrame, window: int) -> DataFrame:
    """``doc_id, n_words, text_hash, halves``: a hash of each text and of its chosen half windows."""
    half = (window + 1) // 2

    def choose(parts):
        for part in parts:
            texts = as_bytes(part["text"])
            for start, end in batches(texts):
                hashes, offsets = hash_words([text.split() for text in texts[start:end]])
                valid = inside(offsets, window)
                found = anchors(window_hashes(hashes, half), valid, window - half + 1)
                ends = np.searchsorted(np.flatnonzero(valid), offsets)
                halves = [np.unique(found[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                whole = [int(window_hashes(hashes[a:b], b - a)[0]) if b > a else 0 for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                sizes = np.cumsum([0, *map(len, halves)])
                lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(halves).astype(np.int64)))
                columns = [part["doc_id"].slice(start, end - start), pa.array(np.diff(offsets)), pa.array(np.array(whole, np.uint64).astype(np.int64)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "text_hash", "halves"])

    return documents.mapInArrow(choose, "doc_id long, n_words long, text_hash long, halves array<long>")


def second_level(candidates: DataFrame, window: int) -> DataFrame:
    """``window_hash, doc_id, start`` of the full windows around repeated half windows."""
    half = (window + 1) // 2

    def extend(parts):
        for part in parts:
            for text, doc_id, halves in zip(as_bytes(part["text"]), part["doc_id"].to_pylist(), part["halves"], strict=True):
                if not halves.is_valid:
                    continue
                hashes, offsets = hash_words([text.split()])
                found = anchors(window_hashes(hashes, half), inside(offsets, window), window - half + 1)
                starts = np.flatnonzero(np.isin(found, halves.values.to_numpy().astype(np.uint64)))
                full = window_hashes(hashes, window)[starts].astype(np.int64)
                columns = [pa.array(full), pa.array(np.full(len(starts), doc_id)), pa.array(starts.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["window_hash", "doc_id", "start"])

    return candidates.select("doc_id", "text", "halves").mapInArrow(extend, "window_hash long, doc_id long, start int")


def repeated_starts(documents: DataFrame, window: int) -> DataFrame:
    """``doc_id, all_repeated, starts`` for documents with a window that an earlier one holds."""
    level = stored(first_level(documents, window), "half-windows")
    # Documents with the same words throughout count as one text; later copies are repeats as a whole.
    texts = level.where(F.col("n_words") >= window).groupBy("text_hash", "n_words").agg(F.min("doc_id").alias("first_id"))
    copies = level.join(texts, ["text_hash", "n_words"]).where("doc_id > first_id").select("doc_id", F.lit(True).alias("all_repeated"))
    halves = level.select("text_hash", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high")).where("low != high")
    kept = halves.join(shared.select("half"), "half").groupBy("text_hash").agg(F.collect_set("half").alias("halves"))
    chosen = texts.join(kept, "text_hash").groupBy(F.col("first_id").alias("doc_id")).agg(F.flatten(F.collect_list("halves")).alias("halves"))
    full = stored(second_level(documents.join(chosen, "doc_id"), window), "windows")
    owners = full.groupBy("window_hash").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last")
    later = full.join(owners.select("window_hash", "owner"), "window_hash").where("doc_id > owner")
    starts = later.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    return copies.distinct().join(starts, "doc_id", "full")


def without_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row: its words that no earlier document repeats.

    Words are removed where a window of ``window`` words around them also begins in a document with
    a smaller ``doc_id``, judged on the texts as given; the others are joined by one space. A text
    with nothing to remove also comes back so joined. Null texts have no words, and texts shorter
    than a window stay whole, as do rows without an id.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def cut(parts):
        for part in parts:
            kept, counts, removed = [], [], []
            columns = as_bytes(part["text"]), part["all_repeated"].to_pylist(), part["starts"]
            for text, whole, starts in zip(*columns, strict=True):
                words = text.split()
                counts.append(len(words))
                if whole:
                    words = []
                elif starts.is_valid:
                    begin = starts.values.to_numpy()
                    gone = covered(begin[begin < len(words)], window, len(words))
                    words = [words[i] for i in np.flatnonzero(~gone)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            columns = [part["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    found = rows.join(repeated_starts(rows, window), "doc_id", "left")
    return found.select("doc_id", "text", "all_repeated", "starts").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def removal_report(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from every document in the folder ``root``, and a digest of what is kept."""
    found = without_repeats(tables.read(spark, root, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
