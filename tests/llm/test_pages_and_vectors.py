"""Operators on web pages and embeddings. All pages, hosts and vectors are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tunelake.llm.components import connected_components, smallest_in_component
from tunelake.llm.embedding_dedup import near_duplicate_vectors
from tunelake.llm.html_text import extract_main_text, page_blocks
from tunelake.llm.url_filter import judge_pages

PAGES = "page_id long, url string, html string"


def test_main_text_of_an_article():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">menu</a></nav>
    <div class="cookie notice">We use cookies</div><article><h1>Head &amp; line</h1><p><b>One<br><p>Two
      lines<!-- hidden --> &lt;b&gt;</p><div class="comments"><p>first!</p></div><p>3 < 4</article><footer>foot</footer>"""
    assert [text for _, inside, text in page_blocks(page) if inside] == ["Head & line", "One", "Two lines <b>", "3 < 4"]
    assert page_blocks(None) == page_blocks("") == [] and page_blocks("<p") == []


def test_marks_around_an_article_do_not_silence_it():
    for around in ('div class="content has-sidebar"', 'div id="page" class="no-header"', 'div class="sidebar"', "form", 'a class="widget"'):
        page = f'<body><{around}><article><p>Text <span class="ad">buy</span>here</p></article></{around.split()[0]}><nav>menu</nav></body>'
        assert [text for _, _, text in page_blocks(page)] == ["Text here"]
    assert [t for *_, t in page_blocks('<article><p>Text</p><div class="comments"><article>first!</article></div></article>')] == ["Text"]
    assert page_blocks('<div class="Box Sidebar">links</div><div class="has-sidebar">text</div>') == [("div has-sidebar", False, "text")]


def test_repeated_branches_of_a_site_are_removed(spark):
    body = "<html><body><div><p>Welcome to our site</p></div><section><p>Story {0} about {1}</p></section></body></html>"
    rows = [(i, "http://h.example/x", body.format(i, i * i)) for i in range(20)] + [(99, "http://one.example/", body.format(1, 2)), (100, None, None)]
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[3] == ("Story 3 about 9", 15)
    assert found[99][0] == "Welcome to our site\nStory 1 about 2"
    assert found[100] == ("", 0)
    assert extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_repeated_notices_inside_articles_are_removed(spark):
    body = "<article><h1>Day {0}</h1><p>Report {0} of the day</p><p>Read our magazine</p></article>"
    rows = [(i, "http://h.example/x", body.format(i)) for i in range(20)] + [(50 + i, None, body.format(7)) for i in range(20)]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[3] == "Day 3\nReport 3 of the day"
    assert found[50] == "Day 7\nReport 7 of the day\nRead our magazine"  # pages without a host are no site


def test_headings_stay_with_the_text_below_them(spark):
    body = "<article><h2>Report</h2><p>Day {0}</p><h3>Offer</h3><p>Read our magazine</p><h2 class=x>References</h2><ul><li>Source {0}</ul></article>"
    rows = [(i, "http://h.example/x", body.format(i)) for i in range(20)]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[3] == "Report\nDay 3\nReferences\nSource 3"


def test_quotes_within_attributes():
    texts = lambda page: [text for *_, text in page_blocks(page)]
    assert texts("<p title=it's>One</p><p>Two don't</p><p>Three</p>") == ["One", "Two don't", "Three"]
    assert texts("""<p title="a > b" id = 'c>d' hidden>One</p><p title="open>Two</p>""") == ["One", "Two"]


def test_copies_do_not_make_content_a_template(spark):
    body = lambda i: "<body><div>" + "".join(f"<p>Part {k} of story {i}</p>" for k in range(10)) + "</div></body>"
    rows = [(i, "http://h.example/x", body(max(i, 1000))) for i in range(1050)]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    for i in (0, 999, 1049):
        assert found[i].split("\n") == [f"Part {k} of story {max(i, 1000)}" for k in range(10)]


def test_rules_and_spreading_distrust(spark):
    link = '<a href="http://{0}/">x</a>'.format
    rows = [(1, "https://A.example.org/es/1", ""), (2, "https://a.example.org/en/17?q", ""), (3, "http://example.org/en/2", ""),
            (4, "http://bad.com/de/x", ""), (5, "http://friend.net/1", link("bad.com")), (6, "http://good.com/fr/x", link("liked.net")),
            (7, "http://liked.net/1", ""), (8, None, None), (9, "no url", ""), (10, "http://other.net#a/b", ""), (4, "http://bad.com/de/x", "")]
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
             for r in judge_pages(spark.createDataFrame(rows, PAGES).withColumn("rule", F.lit(1))).collect()}
    assert found == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("a.example.org", "/en/17", "example.org/en/1", "block"),
        3: ("example.org", "/en/2", "org/", "allow"), 4: ("bad.com", "/de/x", "com/de/", "block"),
        5: ("friend.net", "/1", None, "block"), 6: ("good.com", "/fr/x", "com/fr/", "allow"), 7: ("liked.net", "/1", None, "allow"),
        8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("other.net", "", None, "allow")}
    assert judge_pages(spark.createDataFrame([], PAGES)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(30, 48))
    x = np.concatenate([c + rng.normal(size=(25, 48)) * 0.1 for c in centres] + [np.repeat(centres[:1], 60, 0), rng.normal(size=(300, 48))])
    labels = [int(v) for v in rng.integers(0, 2, len(x))]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)[None, :]) & ~np.eye(len(x), dtype=bool)
    odd = [(9000, None, 1), (9001, [0.0] * 48, 1), (9002, [float("nan")] * 48, 1), (9003, [None] * 48, 1), (9004, x[0].tolist(), None), (9005, [1.0], 1)]
    rows = [(i, v.tolist(), y) for i, (v, y) in enumerate(zip(x, labels, strict=True))] + odd
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("code", F.lit("x"))
    found = {r["vec_id"]: r for r in near_duplicate_vectors(frame).collect()}
    links = np.array([found[i]["n_links"] for i in range(len(x))])
    assert (links <= close.sum(1)).all() and links.sum() >= 0.95 * close.sum()
    for i in range(len(x)):
        assert found[i]["kept"] == (found[i]["component_id"] == i) and found[i]["component_id"] <= i
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(9000, 9006))
    assert near_duplicate_vectors(frame.where("false")).count() == 0


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (3, 2), (2, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(200, 260)]}, 2: 2, 3: 2}


def test_smallest_value_of_large_and_small_components(spark, monkeypatch):
    monkeypatch.setattr("tunelake.llm.components.BROADCAST_COMPONENTS", 4)
    nodes = [(i, 0, 500 - i) for i in range(50)] + [(i, i - i % 2, i) for i in range(100, 140)] + [(200, 200, None)]
    frame = spark.createDataFrame(nodes, "node long, component long, value long")
    found = {r["node"]: r["smallest"] for r in smallest_in_component(frame, "value").collect()}
    assert found == {**dict.fromkeys(range(50), 451), **{i: i - i % 2 for i in range(100, 140)}, 200: None}
    assert smallest_in_component(frame.where("false"), "value").count() == 0
