"""Quality rules: repetition and length rules, then a line labeller that tells content from boilerplate.

A linear-chain conditional random field labels the lines of a text together: each line's counts
(symbols, capitals, repeated words, ...) speak for one label, and neighbouring lines tend to share
it. The best labelling is found by Viterbi decoding, and the share of words in content lines
decides whether the document stays. The field is fitted on documents with a quality label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.llm import tables
from poststream.llm.words import as_bytes, batches, covered, hash_words, inside, window_hashes

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\r\x0b\x0c"
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
CONTINUATION = bytes(range(0x80, 0xC0))
MIN_WORDS = 20
REPEAT_WORDS = 8
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
# Labelled documents the line labeller is fitted on, at most.
TRAINING_DOCUMENTS = 3000
BOILERPLATE, CONTENT = 0, 1
N_FEATURES = 8


def count(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row of shares between 0 and 1 per line, with a constant last."""
    out = np.zeros((len(lines), N_FEATURES), np.float32)
    seen = set()
    for row, line in zip(out, lines, strict=True):
        words = line.split()
        n = len(words) or 1
        size = len(line) or 1
        row[:] = (
            min(1.0, 4 * count(line, SYMBOLS) / size),
            min(1.0, 4 * count(line, b"!?") / size),
            count(line, CAPITALS) / size,
            count(line, DIGITS) / size,
            1 - len(set(words)) / n,
            line in seen,
            n < 4,
            1.0,
        )
        seen.add(line)
    return out


@dataclass(frozen=True)
class LineLabeller:
    """Weights of the field: per label and feature, and for each pair of adjoining labels."""

    features: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return features.astype(np.float64) @ self.features.T

    def labels(self, scores: np.ndarray) -> list[int]:
        """Viterbi decoding of one text's line scores; ties go to content."""
        (stay_b, b_to_c), (c_to_b, stay_c) = self.transitions.tolist()
        back = []
        b, c = 0.0, 0.0
        for i, (score_b, score_c) in enumerate(scores.tolist()):
            if i:
                from_b = (b + stay_b > c + c_to_b, b + b_to_c > c + stay_c)
                b, c = max(b + stay_b, c + c_to_b), max(b + b_to_c, c + stay_c)
                back.append(from_b)
            b, c = b + score_b, c + score_c
        label = CONTENT if c >= b else BOILERPLATE
        path = [label]
        for from_b in reversed(back):
            label = BOILERPLATE if from_b[label] else CONTENT
            path.append(label)
        return path[::-1]


def fit(sequences: list[np.ndarray], labels: list[int], steps: int = 150, rate: float = 0.2, l2: float = 1e-3) -> LineLabeller:
    """Maximum-likelihood weights by gradient ascent; each text's lines all carry its label.

    Without texts of both labels there is nothing to tell apart, and every line is content.
    """
    weights, moves = np.zeros((2, N_FEATURES)), np.zeros((2, 2))
    if len(set(labels)) < 2:
        weights[CONTENT, -1] = 1
        return LineLabeller(weights, moves)
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    sequences, y = [sequences[i] for i in order], np.asarray(labels)[order]
    lengths = np.array([len(s) for s in sequences])
    # Line i of every text that has one: texts are sorted by length, so they are a leading slice.
    steps_at = [np.stack([s[i] for s in sequences[: np.searchsorted(-lengths, -i, "left")]]).astype(float) for i in range(lengths[0])]
    share = 1 / np.bincount(y, minlength=2)[y]  # both labels weigh the same
    share /= share.sum()
    per_line = share / lengths
    speed = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(steps):
        forward, total = [], None
        for x in steps_at:
            s = x @ weights.T
            if forward:
                s = s + np.logaddexp(total[: len(x), :1] + moves[0], total[: len(x), 1:] + moves[1])
                total[: len(x)] = s
            else:
                total = s.copy()
            forward.append(s)
        grad_w, grad_m = -l2 * weights, -l2 * moves
        after = np.zeros((0, 2))
        for i in range(len(steps_at) - 1, -1, -1):
            x, alpha = steps_at[i], forward[i]
            n = len(x)
            beta = np.zeros((n, 2))
            if len(after):
                m = len(after)
                onward = after + steps_at[i + 1] @ weights.T
                joint = alpha[:m, :, None] + moves + onward[:, None, :]
                beta[:m] = np.logaddexp(moves[:, 0] + onward[:, :1], moves[:, 1] + onward[:, 1:])
                joint = np.exp(joint - np.logaddexp.reduce(joint.reshape(m, 4), axis=1)[:, None, None])
                truth = np.zeros_like(joint)
                truth[np.arange(m), y[:m], y[:m]] = 1
                grad_m = grad_m + np.einsum("n,nij->ij", per_line[:m], truth - joint)
            p = alpha + beta
            p = np.exp(p - np.logaddexp(p[:, :1], p[:, 1:]))
            grad_w = grad_w + ((np.eye(2)[y[:n]] - p) * per_line[:n, None]).T @ x
            after = beta
        speed = [0.9 * v + rate * g for v, g in zip(speed, (grad_w, grad_m), strict=True)]
        weights, moves = weights + speed[0], moves + speed[1]
    return LineLabeller(weights, moves)


def lines_with_words(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip(BLANKS)]


def fit_labeller(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineLabeller:
    """Fit the labeller on at most ``limit`` documents with a quality label, picked by a hash of their id."""
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", "text")

    def measure(parts):
        for part in parts:
            found = [line_features(lines_with_words(text)) for text in as_bytes(part["text"])]
            yield pa.RecordBatch.from_arrays([part["quality"].cast(pa.int32()), pa.array([f.tobytes() for f in found], pa.binary())], ["quality", "lines"])

    rows = [(r.quality, np.frombuffer(r.lines, np.float32).reshape(-1, N_FEATURES)) for r in texts.mapInArrow(measure, "quality int, lines binary").collect()]
    rows = [(quality, lines) for quality, lines in rows if len(lines)]
    return fit([lines for _, lines in rows], [quality for quality, _ in rows])


def repeated_words(words: list[list[bytes]], length: int = REPEAT_WORDS) -> np.ndarray:
    """Per text the words inside windows of ``length`` words that it holds twice or more."""
    hashes, offsets = hash_words(words)
    starts = np.flatnonzero(inside(offsets, length))
    text = np.repeat(np.arange(len(words)), np.diff(offsets))
    windows = window_hashes(hashes, length)[starts] + text[starts].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(starts), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return np.bincount(text[covered(starts[twice], length, int(offsets[-1]))], minlength=len(words))


COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double"


def measure_texts(texts: list[bytes], labeller: LineLabeller) -> dict[str, list]:
    out = {name.split()[0]: [] for name in COLUMNS.split(", ")}
    words = [text.split() for text in texts]
    out["n_repeat_words"] = repeated_words(words).tolist()
    for text, own in zip(texts, words, strict=True):
        lines = lines_with_words(text)
        out["n_words"].append(len(own))
        out["word_chars"].append(len(text) - count(text, BLANKS + CONTINUATION))
        out["n_symbols"].append(count(text, SYMBOLS))
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
        sizes = [len(line.split()) for line in lines]
        kinds = labeller.labels(labeller.scores(line_features(lines))) if lines else []
        content = sum(size for size, kind in zip(sizes, kinds, strict=True) if kind == CONTENT)
        out["content_share"].append(content / len(own) if own else 0.0)
    return out


def assess(documents: DataFrame, labeller: LineLabeller) -> DataFrame:
    """Each row of ``documents`` with its measures, ``base_failed`` and ``kept``.

    A null or empty text has no words and is not kept. Repeated rows are judged one by one.
    Columns of ``documents`` other than ``text`` pass through; measures replace any of the same name.
    """
    names = [name.split()[0] for name in COLUMNS.split(", ")] + ["base_failed", "kept"]
    rows = documents.drop(*(name for name in names if name != "text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), COLUMNS])

    def measure(parts):
        for part in parts:
            texts = as_bytes(part["text"])
            for start, end in batches(texts):
                found = measure_texts(texts[start:end], labeller)
                own = part.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, found.values())], [*own.schema.names, *found])

    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return (
        rows.mapInArrow(measure, schema)
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= MIN_CONTENT_SHARE))
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document in the folder ``root``."""
    documents = tables.read(spark, root, "documents", "doc_id", "text")
    labeller = fit_labeller(documents, tables.read(spark, root, "labels", "doc_id", "quality"))
    return assess(documents, labeller).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"
    )
