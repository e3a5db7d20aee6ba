"""Main text of pages: made-up layouts that the network has not seen, and articles of the pages table."""

import html
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from padron.llm import jobs, main_text


@pytest.fixture(scope="module")
def words():
    draw = np.random.default_rng(5)
    return ["".join(draw.choice(list("abcdeinorst"), draw.integers(1, 9))) + draw.choice(["", "", "", ",", "."]) for _ in range(20_000)]


@pytest.fixture(scope="module")
def model(words):
    return main_text.train(words)


def test_blocks():
    page = """<title>T &amp; t</title><script>if (a < b) "</p>";</script><!-- <p>no</p> --><div class='Side-Bar x'> a<b>b</b> \n c<br>d
    <p>one<p>two <a href="a>b">three</a></div>e &lt;p&gt;<ul><li>f<li>g</ul><img alt="h"><style>p{}"""
    blocks = main_text.blocks_of(page)
    assert [b.text for b in blocks] == ["T & t", "ab c d", "one", "two three", "e <p>", "f", "g"]
    names = [main_text._hashed(n) for n in ("<div>", "side", "bar", "x", "<p>")]
    assert blocks[2].path == blocks[3].path == tuple(names) and blocks[4].path == ()
    assert [round(b.linked, 1) for b in blocks[2:4]] == [0, 0.6]
    assert main_text.blocks_of("") == main_text.blocks_of("<p") [1:] == main_text.blocks_of("<script>x") == []


def test_gradients_are_slopes(words):
    model, draw = main_text.BlockLabeller(), np.random.default_rng(1)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    pages = [main_text.blocks_of(main_text.made_up_page(draw, words)) for _ in range(3)] + [[]]
    some = main_text.as_numbers(pages)
    labels = draw.integers(0, 2, len(some.other)).astype(float)

    def loss():
        odds = model.odds(some)
        return np.mean(np.logaddexp(0, odds) - labels * odds)

    for name, slopes in model.gradients(some, labels).items():
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        before, changes = model.p[name][at], []
        for step in 1e-2, -1e-2:
            model.p[name][at] = before + step
            changes.append(loss())
        model.p[name][at] = before
        assert (changes[0] - changes[1]) / 2e-2 == pytest.approx(slopes[at], rel=0.05, abs=1e-4), name


def test_unseen_layouts(words, model):
    draw = np.random.default_rng(77)
    pages = [main_text.blocks_of(main_text.made_up_page(draw, words)) for _ in range(300)]
    labels = np.array([b.text.startswith(main_text.MAIN) for page in pages for b in page])
    pages = [[b._replace(text=b.text.lstrip(main_text.MAIN)) for b in page] for page in pages]
    assert np.mean((model.odds(main_text.as_numbers(pages)) > 0) == labels) > 0.98


def test_odd_pages(spark, model):
    article = "<article><h1>Title of it</h1>" + "<p>Some words of a story, told at length.</p>" * 20_000 + "</article>"
    pages = [None, "", "<nav><a>Home</a></nav>", "plain text only", "<html><body>" + article + "<footer>© 2024</footer>", "<" * 5_000, "<p a='" * 500]
    rows = spark.createDataFrame([(i, p, "x") for i, p in enumerate(pages)], "page_id int, html string, text string")
    found = {r.page_id: r.t for r in rows.select("page_id", main_text.main_text(F.col("html"), model).alias("t")).collect()}
    assert found[0] == found[1] == found[2] == ""
    assert found[4] == "Title of it" + " Some words of a story, told at length." * 20_000


def test_articles_of_pages(spark, sf001, odd):
    for folder in sf001, odd:
        pages = {r.page_id: r.html or "" for r in jobs.table(spark, folder, "pages").collect()}
        found = jobs.main_text_of_pages(spark, folder).collect()
        right = 0
        for r in found:
            article = re.search("<article>(.*?)</article>", pages[r.page_id], re.S)
            own = re.sub("</?b>", "", re.sub("</?(?:p|h1)>|<br>", " ", article[1])) if article else ""
            right += r.text == " ".join(html.unescape(own).split())
            assert r.n_chars == len(r.text)
        assert len(found) == len(pages) and right / len(found) > 0.98


def test_no_pages(spark):
    none = spark.createDataFrame([], "html string")
    assert none.select(main_text.main_text(F.col("html"), main_text.learn_labeller(none))).count() == 0
