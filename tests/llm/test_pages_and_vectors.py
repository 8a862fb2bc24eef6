"""Web pages, archives, vectors and mixing on small made-up rows with odd ones among them."""

import hashlib
import re

import numpy as np
import pytest
import zstandard

from poststream.llm import main_text, mixing, vector_graph, warc
from poststream.session import checkpoint_folder

PAGE = "page_id long, url string, html string, path string, text string, bundle string"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<nav>menu</nav><article><h1>T &amp; U</h1><p>a<b>b</b>\n c<br>d<aside>no</aside></article><footer>f", "T & U ab c d"),
        ('<div class="sidebar">x</div><div id=content><h2>T</h2><p>Some long text<p>more</div><div class="comments">no</div>', "T Some long text more"),
        ("plain &lt;b&gt; a < b", "plain <b> a < b"),
        ("<!-- never closed", ""),
        ("<table><tr><td>a<td>b</table><script>var t='</p>'", "a b"),
        ('<body class="no-sidebar"><div class="post has-comments"><h1>T</h1><p>a</p></div></body>', "T a"),
        ('<article><header class="entry-header"><h1>T</h1></header><p class="market-share">a</p></article>', "T a"),
        ('<article><p>a</p><ul><li class="comment"><p>no</p></li></ul><table><tr><td class="sidebar"><p>no<td>b</table>c</article>', "a b c"),
        ('<article data-id="sidebar"><ul><li><p>a<li>b</ul><div id="site-footer">no</div></article>', "a b"),
        ("", ""),
        (None, ""),
    ],
)
def test_main_text_of_single_pages(spark, page, text):
    pages = spark.createDataFrame([(1, None, page, "x", "y", "z")], PAGE)
    assert [r.text for r in main_text.extract_text(pages).collect()] == [text]


@pytest.mark.parametrize("depth", [3, 110, 5000])
def test_text_in_and_after_deeply_nested_elements_is_kept(depth):
    inner = "<div>" * depth + "deep<nav><ul><li>menu</ul></nav>on" + "</div>" * depth
    tree = main_text.parse(f"<div><article><p>first</p>{inner}<p>after</p></article></div><footer>end</footer>")
    assert main_text.blocks(tree, main_text.article_path(main_text.wrapper_of(tree)), set()) == ["first", "deep", "on", "after"]


def test_text_that_never_changes_on_a_host_is_the_templates(spark):
    page = "<body><div><h2>Title {0}</h2><p>First story {0} and more of it</p><p>Second part {0}</p></div><div>Sign up now</div></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i), "", "", "") for i in range(30)]
    found = main_text.extract_text(spark.createDataFrame(rows, PAGE).repartition(4)).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i} First story {i} and more of it Second part {i}" for i in range(30)}


@pytest.mark.parametrize("tag", ["article", "div"])
def test_text_that_copies_of_a_page_share_is_kept(spark, tag):
    page = f"<body><nav>menu</nav><{tag} id='p-{{0}}'><h2>Title {{0}}</h2><p>Story {{0}}</p><blockquote>A quote</blockquote><ul><li>one<li>two</ul><p>The end</{tag}></body>"
    rows = [(i, f"http://a.example/{i}", page.format("x" if i < 12 else "y"), "", "", "") for i in range(13)]
    found = main_text.extract_text(spark.createDataFrame(rows, PAGE).repartition(4)).collect()
    text = "Title {0} Story {0} A quote one two The end"
    assert {r.page_id: r.text for r in found} == {i: text.format("x" if i < 12 else "y") for i in range(13)}


def test_wrappers_do_not_grow_with_the_pages_ids():
    page = "<body><div id='post-{0}'><h2>{0}</h2><p>Story of {0}</div></body>"
    wrapper = main_text.wrapper_of(main_text.parse(page.format("a")))
    for word in ("b", "c", "d"):
        wrapper = main_text.merge(wrapper, main_text.wrapper_of(main_text.parse(page.format(word))))
    assert len(wrapper.children[0].children) == 1


def test_archives_hold_every_page_once(spark, tmp_path):
    long = "<p>é" * 100_000
    html = ["a" * 100, "a" * 100, "a" * 99, "a" * 99, None, "", long, long, "x\r\n\r\ny" * 30]
    urls = ["http://a/\r\nX: y", None] + [f"http://a/{i}" for i in range(7)]
    rows = [(i, url, text, "", "", "") for i, (url, text) in enumerate(zip(urls, html, strict=True))]
    index = warc.write_archives(spark.createDataFrame(rows, PAGE).repartition(2), f"{checkpoint_folder(spark)}/archive-{tmp_path.name}")
    found = {r.page_id: r for r in warc.read_archives(index).collect()}
    first = {1: 0, 7: 6}
    for i, text in enumerate(html):
        data = (text or "").encode()
        expected = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if i in first else "response", first.get(i))
        row = found[i]
        assert (row.payload_bytes, row.payload_digest, row.record_type, row.refers_to) == expected
    bundle = index.first().bundle.removeprefix("file:")
    with open(bundle, "rb") as file:
        whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert whole.startswith(b"WARC/1.1\r\n")
    assert len(re.findall(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", whole)) == len(re.findall(rb"WARC/1.1\r\n", whole))
    assert warc.read_archives(index.limit(0)).count() == 0


def test_vector_links_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_graph, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(3)
    centres = np.repeat(rng.normal(size=(6, 16)), [200, 40, 5, 2, 1, 1], axis=0)
    points = np.concatenate([centres + 0.15 * rng.normal(size=centres.shape), rng.normal(size=(200, 16))]).astype(np.float32)
    points[300:303] = points[0]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], []]
    vectors = [(i, v) for i, v in enumerate([*points.tolist(), *odd])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(4)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_graph.near_duplicates(frame).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    true = linked.sum(axis=1) - 1
    have = np.array([found[i][0] for i in range(len(points))])
    assert len(found) == len(vectors)
    assert (have <= true).all()
    assert have.sum() >= 0.98 * true.sum()
    assert [found[i] for i in range(len(points), len(vectors))] == [(0, i) for i in range(len(points), len(vectors))]
    assert found[300][1] == found[0][1]
    assert vector_graph.near_duplicates(frame.limit(0)).count() == 0


def test_rates_reach_the_targets(spark):
    rng = np.random.default_rng(5)
    shares = rng.dirichlet([0.3, 0.3, 0.3], size=500)
    rows = [(i, int(n), s.tolist()) for i, (n, s) in enumerate(zip(rng.integers(0, 900, 500), shares, strict=True))]
    frame = spark.createDataFrame(rows, "doc_id long, n_tokens long, domains array<double>")
    totals = mixing.domain_totals(mixing.fit_rates(frame, [0.5, 0.3, 0.2]), 3)
    assert np.allclose(totals / totals.sum(), [0.5, 0.3, 0.2], atol=0.03)
    assert mixing.fit_rates(frame, [0.5, 0.5, 0.0]).where("rate < 0").count() == 0
    assert mixing.fit_rates(frame.limit(0), [0.5, 0.5, 0.0]).count() == 0


def test_copies_bring_tokens_to_the_targets(spark):
    have, targets = [0.6, 0.22, 0.18], [0.55, 0.25, 0.2]
    domain = np.repeat(np.arange(3), [int(20_000 * share) for share in have])
    rows = [(i, 100, np.eye(3)[k].tolist()) for i, k in enumerate(domain)]
    rated = mixing.fit_rates(spark.createDataFrame(rows, "doc_id long, n_tokens long, domains array<double>"), targets)
    used = rated.withColumn("rate", mixing.copies(rated.rate, rated.doc_id))
    totals = mixing.domain_totals(used, 3)
    assert np.allclose(totals / totals.sum(), targets, atol=0.01)


def test_toxic_documents_get_no_copies(spark, data_root):
    root = f"{data_root}/sf0.1"
    documents, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    unseen = mixing.mix(documents, labels.where("doc_id % 2 = 0"), mixing.TARGETS).join(labels.where("doc_id % 2 = 1"), "doc_id")
    clean, toxic = unseen.selectExpr("avg(if(toxic = 0 and quality = 1, int(copies > 0), null))", "avg(if(toxic = 1, int(copies = 0), null))").first()
    assert clean > 0.95
    assert toxic > 0.5


def test_links_among_few_points():
    for size in range(1, 6):
        for seed in range(20):
            points = np.random.default_rng(seed).standard_normal((size, 8))
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            found = vector_graph.search(points, vector_graph.prune(points), 0.2)
            expected = (points @ points.T >= 0.2) & ~np.eye(size, dtype=bool)
            assert (found == expected).all()


@pytest.mark.parametrize("size", [1, 2, 3])
def test_groups_of_few_vectors(spark, size):
    rows = [(i, [1.0, 0.01 * i, -1.0]) for i in range(size)] + [(9, None)]
    found = vector_graph.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(map(tuple, found)) == [(i, size - 1, 0) for i in range(size)] + [(9, 0, 9)]
