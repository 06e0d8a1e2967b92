"""Vector search against brute force, and page texts against pages built for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from vigila.llm import vector_search
from vigila.llm.page_text import align, extract_pages, main_text, mark_template, page_parts, parse, Slot
from vigila.llm.vector_search import AXES, hilbert_keys, nearest_vectors


def test_hilbert_neighbours_touch():
    cells = np.random.default_rng(0).integers(0, 2, (4000, AXES)) + 62
    keys = hilbert_keys(cells)
    order = np.argsort(keys)
    assert len(np.unique(keys)) == len(np.unique(cells, axis=0))
    assert np.abs(np.diff(cells[order], axis=0)).sum(axis=1).max() <= AXES


def test_nearest_vectors_equal_brute_force(spark):
    x = np.random.default_rng(3).standard_normal((300, 12)).round(2)
    x[40:90] = x[40]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (904, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(7, x[7].tolist())] + odd
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    for q in range(0, 300, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        want = np.lexsort((np.arange(300), -scores.round(9)))[:20].tolist()
        got = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert np.allclose([r.score for r in got], scores[want]) and [r["rank"] for r in got] == list(range(1, 21))
    assert {r.query_id for r in found} == set(range(0, 300, 20))


def test_large_vectors_in_many_blocks_keep_all_neighbours_and_the_order_of_ties(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 256)
    x = 1000 * np.random.default_rng(9).standard_normal((2000, 16))
    x[100:300:2] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or so few rows would all meet in one task
    try:
        found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(found) == 20 * 20
    for q in range(0, 2000, 100):
        scores = sum(x[q, a] * x[:, a] for a in range(16))
        scores[q] = -np.inf
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])]
        assert got == np.lexsort((np.arange(2000), -scores))[:20].tolist()


def test_vectors_meet_those_of_their_own_length(spark):
    rows = [(i, [1.0, float(i)]) for i in range(1, 9)] + [(20, [1.0, 1.0, 1.0]), (21, [1.0, 2.0, 3.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id").isin(1, 20), 3).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [(1, 1, 8, 9.0), (1, 2, 7, 8.0), (1, 3, 6, 7.0), (20, 1, 21, 6.0)]


def test_no_vectors(spark):
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_article_without_furniture(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='cookie-notice'>We use cookies</div>"
            "<article><h1>A &amp; B</h1><p>First <b>bold</b>\n text<p>Second &eacute;<br>line<div class='ad'>Buy</div><form>Name</form>"
            "<section class='comments'><p>Nice!</p></section></article><aside>More</aside><footer>(c)</footer>")
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", None), (3, None, ""), (4, "x", "just text"), (1, "http://a.example/1", page)]
    found = [(r.page_id, r.text) for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    assert sorted(found) == [(1, "A & B\nFirst bold text\nSecond é line")] * 2 + [(2, ""), (3, ""), (4, "just text")]


def test_template_of_a_host_without_article_tags(spark):
    rows = [(i, f"http://b.example/{i}", f"<body><div><div>Our house rules</div></div><div><p>Story {i} is told here.</p></div></body>") for i in range(9)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text == f"Story {r.page_id} is told here." for r in found)


def test_template_inside_articles_is_dropped(spark):
    rows = [(i, f"http://c.example/{i}", f"<article><h1>Title {i}</h1><p>Story {i} is told here.</p><div>Get our letter every week</div></article>")
            for i in range(9)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text == f"Title {r.page_id}\nStory {r.page_id} is told here." for r in found)


def test_stories_published_twice_are_no_template(spark):
    tale = "A long tale of the sea and of those who sail on it, told in full. " * 4
    told = {1: tale, 2: tale, 3: "Another story, as long as one needs to be. " * 5}
    rows = [(i, f"http://d.example/{i}", f"<body><div>House rules</div><div class='day'>Day {i}</div><div class='text'>{text}</div></body>") for i, text in told.items()]
    copies = [(i, f"http://e.example/{i}", rows[0][2].replace("Day 1", f"Day {i}")) for i in range(10, 16)]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows + copies, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Day {i}\n{text.strip()}" for i, text in told.items())
    assert all(tale.strip() in found[i] for i in range(10, 16))


def test_template_of_pages_whose_trees_differ(spark):
    def page(i):
        extra = f"<div>Only on {i}</div>" if i % 3 == 0 else ""
        return (f"<body><div class='page-{i}'>{extra}<div class='v{i % 4}'>Our house rules</div><div id='s{i}'><p>Story {i} is told here.</p></div></div>"
                f"<div class='end{i}'>Printed in town</div></body>")
    rows = [(i, f"http://f.example/{i}", page(i)) for i in range(12)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text == (f"Only on {r.page_id}\n" if r.page_id % 3 == 0 else "") + f"Story {r.page_id} is told here." for r in found)


def test_deeply_nested_pages():
    pages = [parse("<div>" * 5000 + f"<div>Rules</div><div>Story {i}</div>" + "</div>" * 5000) for i in range(4)]
    mark_template(pages)
    assert [main_text(page) for page in pages] == [f"Story {i}" for i in range(4)]


def _most_matches(slot, part):
    """The best matching by trying every way to pair the inner nodes in order."""
    def pairings(a, b):
        if not a or not b:
            return 0
        return max(pairings(a[1:], b), pairings(a, b[1:]), _most_matches(a[0], b[0]) + pairings(a[1:], b[1:]) if a[0].tag == b[0].node.tag else 0)
    return 1 + pairings(slot.children, part.children)


def test_matching_equals_brute_force():
    rnd = random.Random(5)

    def tree(depth):
        inner = "".join(tree(depth - 1) for _ in range(rnd.randint(0, 3))) if depth else ""
        tag = rnd.choice(["div", "section"])
        return f"<{tag} id='{rnd.random()}'>{rnd.random()}{inner}</{tag}>"
    for _ in range(60):
        wrapper, page = Slot("#root"), page_parts(parse(tree(3) + tree(2)))
        align(wrapper, page_parts(parse(tree(3) + tree(2))))
        old, best = set(), _most_matches(wrapper, page)
        todo = [wrapper]
        for slot in todo:
            old.add(slot)
            todo.extend(slot.children)
        align(wrapper, page)
        todo, matched = [page], 0
        for part in todo:
            matched += part.slot in old
            todo.extend(part.children)
        assert matched == best
