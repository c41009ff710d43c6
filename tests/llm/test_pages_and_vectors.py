"""Page texts and vector operators against plain Python, on rows made up for these tests."""

import hashlib
from fractions import Fraction

import numpy as np
import pytest

from tessera.llm.centroids import SortedCentroids, cluster_vectors
from tessera.llm.main_text import extract_main_text, main_text
from tessera.llm.vectors import as_integers
from tessera.llm.whitening import whiten

_LONG = "This is a rather long sentence of the article, which goes on and on for a while. " * 3

_PAGE = f"""<!DOCTYPE html><html><head><title>Title</title><style>p {{}}</style></head><body class="has-sidebar">
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">A menu</a><li><a href="/b">entry</a></ul></nav>
<div class="cookie-notice">We use cookies.</div>
<article><header><h1>The &amp; heading</h1></header><p>Short.<p>{_LONG}<br>after&nbsp;a   break<script>var t = "</p>";</script>
<div class="ad-box"><p>Buy this!</p></div><ul><li>one<li>two <b>bold</b></ul><p hidden>not shown</p>
<table><tr><td>a cell<td>another</table><form><input><label>Name</label></form><p>The end.</p>
<section id="comments"><p>{_LONG} says a reader</p></section></article>
<aside>Beside</aside><footer>&copy; Site</footer></body></html>"""


def test_main_text_keeps_the_article_alone():
    end = " ".join(_LONG.split())
    wanted = ["The & heading", "Short.", f"{end} after a break", "one", "two bold", "a cell", "another", "The end."]
    assert main_text(_PAGE).split("\n") == wanted


def test_main_text_finds_an_unmarked_article_by_its_ratios():
    menu = "".join(f'<li><a href="/{i}">Menu entry {i}</a></li>' for i in range(12))
    page = f"<body><ul>{menu}</ul><h2>Heading</h2><p>{_LONG}</p><p>Short.</p><p>{_LONG}</p><ul>{menu}</ul></body>"
    text = " ".join(_LONG.split())
    assert main_text(page) == f"Heading\n{text}\nShort.\n{text}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""), ("", ""), ("plain", "plain"), ("<p>", ""), ("<nav>menu</nav>", ""), ("</div></p>a<b>b</b> &lt;i&gt; &#x41;", "ab <i> A"),
        ("<article><p>cut off in a ta<b", "cut off in a ta"), ("<form><main><p>in a form</p></main><input></form>", "in a form"),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        ("<article>" + "<p>many words</p>" * 20000, "\n".join(["many words"] * 20000)),
    ],
)
def test_main_text_of_odd_pages(html, text):
    assert main_text(html) == text


def test_extract_main_text_keeps_every_row(spark):
    rows = [(1, _PAGE, "old"), (1, _PAGE, "old"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = extract_main_text(pages).collect()
    assert sorted((r["page_id"] or 0, r["text"]) for r in got) == [(0, ""), (1, main_text(_PAGE)), (1, main_text(_PAGE))]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_as_integers_drops_vectors_with_holes(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.001]), (1, None), (2, [1.0, None]), (3, [nan]), (4, [-inf]), (5, [])]
    df = spark.createDataFrame(rows, "id int, v array<float>")
    assert [r[0] for r in df.select(as_integers(df.v, 1024, 7)).collect()] == [[519, 5], None, None, None, None, []]


def _vectors(n, size, seed, top=900):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, size)) @ rng.normal(size=(size, size)) * top / 8).astype(np.int64) + 100_000


def test_whitening_equals_exact_fractions(spark):
    x = _vectors(60, 5, 1)
    x[7] = x[8]
    rows = [(i, v.tolist(), "e") for i, v in enumerate(x)] + [(90, None, "e"), (91, [1, 2], "e"), (92, [], "e")]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, explained string").repartition(4)
    got = {(r["vec_id"], r["component"]): r for r in whiten(df, 3).collect()}
    assert got.keys() == {(i, c) for i in range(60) for c in (1, 2, 3)}

    n, sums = len(x), x.sum(axis=0).tolist()
    far = [[n * v - s for v, s in zip(row, sums, strict=True)] for row in x.tolist()]
    exact = [[float(Fraction(sum(r[a] * r[b] for r in far), n**3)) for b in range(5)] for a in range(5)]
    variance, directions = np.linalg.eigh(np.array(exact))
    for c in (1, 2, 3):
        wanted = np.array(far) / n @ directions[:, -c] / np.sqrt(variance[-c])
        found = np.array([got[i, c]["whitened"] for i in range(n)])
        assert np.allclose(found * np.sign(found[0]), wanted * np.sign(wanted[0]), atol=1e-9)
        assert got[0, c]["explained"] == pytest.approx(variance[-c] / variance.sum(), rel=1e-12)
    assert all(r["deviation"] == sum(v * v for v in far[i]) and r["n"] == n for (i, _), r in got.items())
    assert max(r["identity_error"] for r in got.values()) < 1e-9


def test_whitening_of_huge_flat_and_missing_vectors(spark):
    schema = "vec_id long, vector array<long>"
    huge = [(0, [2**40, 5]), (1, [-(2**40), 5]), (2, [0, 5])]
    got = {(r["vec_id"], r["component"]): r for r in whiten(spark.createDataFrame(huge, schema)).collect()}
    assert got[0, 1]["deviation"] == 9 * 2**80 and abs(got[0, 1]["whitened"]) == pytest.approx(1.5**0.5)
    assert got[0, 2]["whitened"] is None and got[0, 2]["explained"] == 0
    alike = whiten(spark.createDataFrame([(0, [1, 2])] * 2, schema)).collect()
    assert len(alike) == 4 and all(r["whitened"] is None and r["deviation"] == 0 for r in alike)
    assert whiten(spark.createDataFrame([], schema)).collect() == []


def _nearest(x, centroids):
    distance = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


@pytest.mark.parametrize(("size", "k"), [(1, 7), (2, 40), (3, 1), (64, 40)])
def test_threshold_search_equals_all_distances(size, k):
    rng = np.random.default_rng(size)
    centroids = rng.integers(-9, 9, (k, size))
    centroids[-1] = centroids[0]
    x = rng.integers(-12, 12, (500, size))
    for got, wanted in zip(SortedCentroids(centroids).nearest(x), _nearest(x, centroids), strict=True):
        assert (got == wanted).all()


def test_clusters_equal_a_plain_run(spark):
    x = _vectors(200, 6, 3, 90) - 100_000
    x[11:40] = x[10]
    rows = [(i, v.tolist(), 5) for i, v in enumerate(x)] + [(300, None, 5), (301, [4], 5)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, cluster int").repartition(5)
    got = {r["vec_id"]: r for r in cluster_vectors(df, k=9, rounds=3).collect()}
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = x[order[:9]]
    for _ in range(3):
        cluster, _ = _nearest(x, centroids)
        centroids = np.array([x[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else centroids[c] for c in range(9)])
    cluster, distance = _nearest(x, centroids)
    assert got.keys() == set(range(200))
    for i, r in got.items():
        c = cluster[i]
        assert (r["cluster"], r["distance"], r["centroid"]) == (c, distance[i], centroids[c].tolist())
        assert (r["cluster_inertia"], r["inertia"]) == (distance[cluster == c].sum(), distance.sum())


def test_clusters_of_few_and_no_vectors(spark):
    schema = "vec_id long, vector array<long>"
    few = cluster_vectors(spark.createDataFrame([(1, [1, 2]), (1, [1, 2]), (None, [9, 9])], schema)).collect()
    assert len(few) == 3 and all(r["distance"] == 0 for r in few)
    assert cluster_vectors(spark.createDataFrame([], schema)).collect() == []
