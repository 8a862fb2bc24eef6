"""Graph jobs against direct Python computations on small made-up post graphs."""

import datetime as dt

import numpy as np
import pytest

from poststream.operators.graphs import author_graph, conversation_components, pagerank, thread_roots

# (post_id, author_id, referenced post ids): a chain, a cycle, a fork, unknown and
# self references, ids of different lengths and a non-digit id.
POSTS = [
    ("10", "a", []),
    ("11", "b", ["10"]),
    ("12", "c", ["11", "99"]),
    ("9", "a", ["12"]),
    ("20", "b", ["21"]),
    ("21", "c", ["20"]),
    ("30", "d", ["30"]),
    ("40", "a", ["404"]),
    ("41", "e", ["40"]),
    ("42", None, ["40"]),
    ("x1", "a", ["41"]),
    ("50", "f", []),
]


@pytest.fixture(scope="module")
def table(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [
        (pid, author, [{"type": "replied_to", "id": r} for r in refs], t0 + dt.timedelta(minutes=i))
        for i, (pid, author, refs) in enumerate(POSTS)
    ]
    return spark.createDataFrame(
        rows, "post_id string, author_id string, references array<struct<type:string,id:string>>, first_published timestamp"
    )


def test_thread_roots(table):
    got = {r.post_id: (r.parent_id, r.root_id, r.depth) for r in thread_roots(table).collect()}
    known = {p for p, _, _ in POSTS}
    parent = {p: (refs[0] if refs and refs[0] in known else None) for p, _, refs in POSTS}
    for p in known:
        seen, cur, steps = set(), p, 0
        while parent[cur] is not None and cur not in seen:
            seen.add(cur)
            cur, steps = parent[cur], steps + 1
        expected = (parent[p], None, None) if parent[cur] is not None else (parent[p], cur, steps)
        assert got[p] == expected, p


def test_components(table):
    got = {r.post_id: (r.component_id, r.component_size) for r in conversation_components(table).collect()}
    known = {p for p, _, _ in POSTS}
    group = {p: {p} for p in known}
    for p, _, refs in POSTS:
        for r in refs:
            if r in known and group[p] is not group[r]:
                merged = group[p] | group[r]
                for q in merged:
                    group[q] = merged

    def smallest(ids):
        if all(i.isdigit() for i in ids):
            return min(ids, key=lambda i: (len(i.lstrip("0") or "0"), i.lstrip("0")))
        return min(ids)

    for p in known:
        assert got[p] == (smallest(group[p]), len(group[p])), p


def test_pagerank(table):
    nodes, edges = author_graph(table)
    got = {r.author_id: (r.rank, r.in_weight) for r in pagerank(nodes, edges).collect()}
    names = sorted({a for _, a, _ in POSTS if a})
    ix = {a: i for i, a in enumerate(names)}
    author = {p: a for p, a, _ in POSTS}
    w = np.zeros((len(names), len(names)))
    for p, a, refs in POSTS:
        for r in refs:
            if a and r in author and author[r] and author[r] != a:
                w[ix[a], ix[author[r]]] += 1
    n = len(names)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        out = w.sum(axis=1)
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += 0.85 * rank[i] * w[i] / out[i]
        dangling = rank[out == 0].sum()
        rank = 0.15 / n + flow + 0.85 * dangling / n
    assert abs(sum(r for r, _ in got.values()) - 1.0) < 1e-9
    for a in names:
        assert got[a][0] == pytest.approx(rank[ix[a]], abs=1e-9)
        assert got[a][1] == int(w[:, ix[a]].sum())


def test_thread_sizes(table):
    from poststream.operators.graphs import thread_sizes

    roots = thread_roots(table)
    got = {r.root_id: (r.posts, r.authors, r.max_depth) for r in thread_sizes(table, roots).collect()}
    members = {}
    for r in roots.collect():
        if r.root_id is not None:
            members.setdefault(r.root_id, []).append(r)
    author = {p: a for p, a, _ in POSTS}
    want = {
        root: (len(ms), len({author[m.post_id] for m in ms if author[m.post_id]}), max(m.depth for m in ms))
        for root, ms in members.items()
        if len(ms) >= 2
    }
    assert got == want
