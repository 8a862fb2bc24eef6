"""The Merkle manifest against a tree built row by row."""

import hashlib
import random
from zlib import crc32

import pytest

from poststream.llm import manifest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, tree string, path string, pos long"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    written = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return H(*["-" if v is None else f"{len(v.encode())}:{v}" for v in written])


def grow(nodes):
    """Root of a list of hashes and the siblings of each, as (before, after) per level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for i in members[k]:
                    paths[i].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        nodes, members = [H(*[nodes[k] for k in run]) for run in runs], [[i for k in run for i in members[k]] for run in runs]
    return nodes[0], paths


def expected(docs):
    trees = {}
    for row in docs:
        trees.setdefault(row[3], []).append(row)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    grown = {}
    for source in order:
        trees[source].sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(*row)))
        grown[source] = grow([leaf(*row) for row in trees[source]])
    root, above = grow([grown[source][0] for source in order])
    found = []
    for source, upper in zip(order, above, strict=True):
        for row, path in zip(trees[source], grown[source][1], strict=True):
            path = path + upper
            changed = row[0] is not None and crc32(str(row[0]).encode()) % 2 == 0 and row[1] is not None
            folded = leaf(row[0], row[1].replace("\n", ""), *row[2:]) if changed else leaf(*row)
            for before, after in path:
                folded = H(before, folded, after)
            found.append((row[0], leaf(*row), grown[source][0], root, H(*[s for level in path for s in level]), folded, folded == root))
    return sorted(found, key=str)


def report(spark, tmp_path, docs):
    rows = [(*row, "x", "y", 7) for row in docs]
    spark.createDataFrame(rows, DOCUMENT).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return sorted(map(tuple, manifest.proof_report(spark, str(tmp_path)).collect()), key=str)


@pytest.mark.parametrize("levels", [1, 8])
def test_manifest_equals_a_tree_built_row_by_row(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "SPAN", 3**levels)
    pick = random.Random(levels)
    sizes = {None: 5, "": 1, "é": 3, "z": 4, "big": 83, ":": 10, "two": 2, "nine": 9}
    docs = [
        (pick.randrange(10**6), pick.choice([None, "", "a\nb", "no break", "é\n\n" * 2000]), pick.choice([None, "en"]), source, pick.choice([None, 3]))
        for source, size in sizes.items()
        for _ in range(size)
    ]
    docs += [docs[20]] * 4 + [(None, "a\n", None, None, None), (-5, None, None, "z", None), (docs[20][0], "other\n", "de", docs[20][3], 1)]
    assert report(spark, tmp_path, docs) == expected(docs)


@pytest.mark.parametrize("docs", [[], [(1, "a", "en", None, 1)]])
def test_manifest_of_no_row_and_of_one(spark, tmp_path, docs):
    assert report(spark, tmp_path, docs) == (expected(docs) if docs else [])
