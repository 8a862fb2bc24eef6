"""Nearest vectors in posting lists against a comparison with all vectors."""

import numpy as np
import pytest

from poststream.llm import posting_lists

VECTORS = "vec_id long, embedding array<float>, label int, list int, score string, ids string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, None, 7, "x", "y") for i, v in rows], VECTORS).repartition(3)


def brute_force(rows, count=20):
    good = {i: np.array(v, np.float32).astype(float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for query, own in good.items():
        if query % 20 == 0:
            scores = [(-float((own * v).sum()), i) for i, v in good.items() if i != query and len(v) == len(own)]
            found[query] = [(i, -s) for s, i in sorted(scores)[:count]]
    return {query: best for query, best in found.items() if best}


def search(spark, tmp_path, rows):
    frame(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {}
    for r in sorted(posting_lists.neighbours_of_every_twentieth(spark, str(tmp_path)).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


@pytest.mark.parametrize("rows", [[], [(0, None), (20, [])], [(0, [1.0, 2.0])], [(0, [1.0, 2.0]), (1, [1.0, 2.0])], [(20, [1.0, 0.5]), (40, [-1.0, 3.0]), (3, [0.0, 0.0])]])
def test_few_vectors(spark, tmp_path, rows):
    assert search(spark, tmp_path, rows) == brute_force(rows)


def test_ties_repeats_lengths_and_odd_vectors(spark, tmp_path):
    pick = np.random.default_rng(3)
    rows = [(i, pick.integers(-1, 2, 3).astype(float).tolist()) for i in range(300)]
    rows += [(300 + i, [1.0, 1.0, 1.0]) for i in range(90)] + [(1000 + i, [float(i), 1.0]) for i in range(45)]
    rows += [(2000, [float("nan"), 1.0, 1.0]), (2020, None), (2040, [1.0, None, 1.0]), (2060, [0.0] * 3), (None, [1.0] * 3), (2080, [float("inf")] * 3)]
    assert search(spark, tmp_path, rows + rows[:50]) == brute_force(rows)


def test_most_neighbours_are_found_among_groups_of_any_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(posting_lists, "LIST_ROWS", 40)
    monkeypatch.setattr(posting_lists, "QUERY_ROWS", 20)
    pick = np.random.default_rng(4)
    centres = pick.standard_normal((12, 16))
    tight = centres[0] + 0.01 * pick.standard_normal((700, 16))
    spread = centres[pick.integers(0, 12, 1400)] * pick.uniform(0.2, 3, (1400, 1)) + 0.3 * pick.standard_normal((1400, 16))
    rows = list(enumerate(np.concatenate([tight, spread]).tolist()))
    found, true = search(spark, tmp_path, rows), brute_force(rows)
    assert found.keys() == true.keys()
    shares = [len({i for i, _ in found[q]} & {i for i, _ in true[q]}) / 20 for q in true]
    assert np.mean(shares) >= 0.9
    exact = {q: dict(best) for q, best in brute_force(rows, len(rows)).items()}
    assert all(len(found[q]) == 20 and all(score == pytest.approx(exact[q][i], rel=1e-14, abs=1e-14) for i, score in found[q]) for q in found)
