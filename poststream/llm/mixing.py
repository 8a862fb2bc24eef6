"""Mixing documents to target weights, with soft membership in domains.

A classifier fitted on labelled documents gives every document its probability of belonging to each
domain. Documents then get rates, the expected number of times each is used, so that the expected
tokens per domain match the targets: a least-squares problem over nonnegative rates, solved by
projected gradient steps. A step needs only the domain totals, so documents never leave the
executors; rates start at one and change no more than the targets ask for.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from poststream.llm import tables
from poststream.llm.words import as_bytes, batches
from poststream.session import stored

# Labelled documents the classifier is fitted on, at most.
TRAINING_DOCUMENTS = 6000
BUCKETS = 1 << 18
# Features the classifier uses for each domain: those most over-represented in its texts.
TELLING = 120
PREFIX_BYTES = 4
TOLERANCE = 1e-2
# Share of all tokens that each domain should have; a text can be in one language and yet unwanted.
TARGETS = {"en": 0.6, "de": 0.14, "fr": 0.14, "es": 0.12, "poor": 0.0, "toxic": 0.0}


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the distinct words and word beginnings of each text, their offsets, and word counts."""
    words = [text.lower().split() for text in texts]
    distinct = [set(own) for own in words]
    for own in distinct:
        own.update([word[:PREFIX_BYTES] + b" " for word in own])
    offsets = np.cumsum([0, *map(len, distinct)])
    hashes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(distinct)), np.uint64, offsets[-1])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), offsets, np.array([len(own) for own in words], np.int64)


def posteriors(weights: np.ndarray, buckets: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Softmax of each text's summed feature weights: a row per text.

    ``weights`` has a row per domain that ends with its prior; ``owner`` is the text of each bucket.
    """
    scores = np.stack([np.bincount(owner, own[buckets], n) + own[-1] for own in weights], axis=1)
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def telling(buckets: np.ndarray, domains: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each domain the buckets whose texts are most often in it, measured in standard deviations."""
    counts = np.stack([np.bincount(buckets[domains == k], minlength=BUCKETS) for k in range(len(sizes))])
    total = counts.sum(axis=0)
    share = total / max(1, sizes.sum())
    expected = sizes[:, None] * share
    excess = (counts - expected) / np.sqrt(np.maximum(expected * (1 - share), 1e-9))
    excess[:, total < 5] = -np.inf
    best = np.argsort(-excess, axis=1, kind="stable")[:, :TELLING]
    return np.unique(best[np.take_along_axis(excess, best, axis=1) > 0])


def fit(texts: list[np.ndarray], domains: np.ndarray, n_domains: int, steps: int = 80, rate: float = 0.1) -> np.ndarray:
    """Weights of a logistic classifier on the most telling buckets, by Adam over all texts at once.

    ``texts`` holds the buckets of each text.
    """
    buckets = np.concatenate(texts)
    owner = np.repeat(np.arange(len(texts)), [len(own) for own in texts])
    common = telling(buckets, domains[owner], np.bincount(domains, minlength=n_domains))
    place = np.full(BUCKETS, -1)
    place[common] = np.arange(len(common))
    used = place[buckets] >= 0
    buckets, owner = place[buckets[used]], owner[used]
    weights = np.zeros((n_domains, len(common) + 1))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    truth = np.eye(n_domains)[domains]
    for step in range(1, steps + 1):
        error = posteriors(weights, buckets, owner, len(texts)) - truth
        slope = np.stack([np.append(np.bincount(buckets, e[owner], len(common)), e.sum()) for e in error.T]) / len(texts)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
    out = np.zeros((n_domains, BUCKETS + 1), np.float32)
    out[:, common], out[:, -1] = weights[:, :-1], weights[:, -1]
    return out


def fit_domains(documents: DataFrame, labels: DataFrame, domains: list[str], limit: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Classifier of ``domains`` from at most ``limit`` labelled documents, picked by a hash of their id.

    A toxic text is in ``toxic``, another of low quality in ``poor``, and any other in its language.
    Whole texts are read in the tasks; only the distinct buckets of each, at most ``BUCKETS``, leave them.
    """
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").otherwise(F.col("lang"))
    rows = documents.join(F.broadcast(picked), "doc_id").select(domain.alias("domain"), "text")

    def measure(parts):
        for part in parts:
            found = [np.unique(features([text])[0]).astype(np.int32).tobytes() for text in as_bytes(part["text"])]
            yield pa.RecordBatch.from_arrays([part["domain"], pa.array(found, pa.binary())], ["domain", "buckets"])

    found = rows.where(F.col("domain").isin(domains)).mapInArrow(measure, "domain string, buckets binary").collect()
    if not found:
        return np.zeros((len(domains), BUCKETS + 1), np.float32)
    texts = [np.frombuffer(row.buckets, np.int32) for row in found]
    return fit(texts, np.array([domains.index(row.domain) for row in found]), len(domains))


def classify(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, n_tokens, domains``: words per document and its probability of each domain."""

    def predict(parts):
        for part in parts:
            texts = as_bytes(part["text"])
            for start, end in batches(texts, 1 << 22):
                buckets, offsets, counts = features(texts[start:end])
                owner = np.repeat(np.arange(end - start), np.diff(offsets))
                found = posteriors(weights, buckets, owner, end - start)
                shares = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part["doc_id"].slice(start, end - start), pa.array(counts), shares], ["doc_id", "n_tokens", "domains"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, n_tokens long, domains array<double>")


def domain_totals(rated: DataFrame, n_domains: int) -> np.ndarray:
    """Expected tokens of each domain under the current rates."""
    sums = [F.sum(F.col("rate") * F.col("n_tokens") * F.col("domains")[k]).alias(str(k)) for k in range(n_domains)]
    return np.array([value or 0.0 for value in rated.agg(*sums).first()])


def fit_rates(classified: DataFrame, targets: list[float | None]) -> DataFrame:
    """``classified`` with a nonnegative ``rate`` per document that brings domain totals to ``targets``.

    A domain without a target keeps its tokens. The total is such that no wanted domain shrinks, so
    documents are used again rather than lost. Errors count relative to a domain's own size, which
    makes the problem well-conditioned; steps end once one lowers the error by less than ``TOLERANCE``.
    """
    n = len(targets)
    rated = classified.withColumn("rate", F.lit(1.0))
    have = domain_totals(rated, n)
    if not have.sum():
        return rated
    total = max([h / t for h, t in zip(have, targets, strict=True) if t and h > 0.01 * have.sum()], default=0.0)
    want = np.array([h if t is None else t * total for h, t in zip(have, targets, strict=True)])
    scale = 1 / np.maximum(have, 1e-3 * have.sum())
    overlap = [F.sum(F.col("n_tokens") * F.col("domains")[i] * F.col("domains")[j]) for i in range(n) for j in range(n)]
    gram = np.array(rated.agg(*overlap).first(), float).reshape(n, n) * np.sqrt(np.outer(scale, scale))
    step = 1 / np.linalg.eigvalsh(gram)[-1]
    error, rounds = np.inf, 0
    while True:
        missed = domain_totals(rated, n) - want
        before, error = error, float(scale @ missed**2)
        if error >= (1 - TOLERANCE) * before or error <= TOLERANCE**2 * have.sum():
            return rated
        slope = sum((F.col("domains")[k] * float(step * scale[k] * missed[k]) for k in range(n)), F.lit(0.0))
        rated = rated.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - slope))
        rounds += 1
        if rounds % 8 == 0:
            rated = stored(rated, "rates")


def copies(rate: Column, doc_id: Column) -> Column:
    """Whole number of uses: the rate, rounded up or down by a fixed chance of the document's own.

    On average a document is used as often as its rate says, so the domains' tokens keep their totals.
    """
    chance = F.pmod(F.xxhash64(doc_id, F.lit("mix")), F.lit(1_000_003)) / 1_000_003
    return F.floor(rate + chance).cast("long")


def mix(documents: DataFrame, labels: DataFrame, targets: dict[str, float | None]) -> DataFrame:
    """``doc_id, n_tokens, rate, copies`` and a map of domain probabilities for every row.

    A null or empty text has no tokens and the domains' prior. Without labels all domains are
    equally likely. Rows that repeat an id are rated one by one.
    """
    names = list(targets)
    weights = fit_domains(documents, labels, names)
    rated = fit_rates(stored(classify(documents, weights), "domains"), list(targets.values()))
    shares = F.map_from_arrays(F.array(*map(F.lit, names)), "domains")
    return rated.select("doc_id", "n_tokens", "rate", copies(F.col("rate"), F.col("doc_id")).alias("copies"), shares.alias("domains"))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """Rates that mix the documents in the folder ``root`` to ``TARGETS``."""
    labels = tables.read(spark, root, "labels", "doc_id", "quality", "toxic")
    return mix(tables.read(spark, root, "documents", "doc_id", "text", "lang"), labels, TARGETS)
