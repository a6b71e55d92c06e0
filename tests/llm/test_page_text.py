from __future__ import annotations

import html
import re

import numpy as np
import pytest

from caskbook.llm import page_text as P
from caskbook.llm.page_blocks import page_blocks
from caskbook.llm.recurrent import SequenceLabeller


@pytest.fixture(scope="module")
def labeller():
    return P.trained_labeller()


def article_text(page: str | None) -> str:
    """The paragraphs of a page whose main text is its one article without other parts."""
    inner = (page or "<article></article>").split("<article>")[1].split("</article>")[0]
    blocks = (" ".join(html.unescape(re.sub("<[^>]+>", "", part)).split()) for part in re.split("</?(?:p|h1)>", inner))
    return "\n".join(filter(None, blocks))


def test_whole_tables_give_their_articles(spark, sf01, odd):
    for folder in (sf01, odd):
        source = {(r.page_id, r.url): r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        got = P.document_pages(spark, folder).collect()
        assert len(got) == spark.read.parquet(f"{folder}/pages.parquet").count()
        for r in got:
            assert r.text == article_text(source[(r.page_id, r.url)]) and r.n_chars == len(r.text)


def test_blocks_of_unseen_practice_pages(labeller):
    pages = P.practice(range(10**6, 10**6 + 300))
    found = labeller.probabilities(np.concatenate([x for x, _ in pages]), np.array([len(y) for _, y in pages])) > 0.5
    assert (found == (np.concatenate([y for _, y in pages]) > 0.5)).mean() > 0.99


def test_other_builds_of_pages(labeller):
    # Made-up pages in forms that neither the tables nor the practice pages use word for word.
    pages = [
        """<body><header class="site-header"><a href=/>Wine news</a></header><div id="cookie-notice"><p>We use cookies.</p></div>
        <main><h1>A good&nbsp;year</h1><p>Growers in the north report a
        good <b>harvest</b> &amp; low prices.<p>Rain came late.<div class="advertisement">Buy now</div><ul><li>Red<li>White</ul></main>
        <section id="comments"><h3>2 comments</h3><div class="comment"><p>I agree with all of this, it was a good year.</p></div></section>
        <footer><p>&copy; 2024</p></footer>""",
        """<div class="menu"><a href=1>Home</a> <a href=2>Shop</a></div><div class="post"><h2>Oak</h2><p>Barrels are made of oak. &lt;p&gt; is a tag.</p>
        <script>document.write("<p>no</p>")</script><!-- <p>hidden</p> --></div><div class="sidebar"><h4>Related</h4><a href=3>Cork</a></div>""",
        "",
        "<nav><a href=1>Home</a></nav>",
    ]
    assert P.main_texts(pages, labeller) == [
        "A good year\nGrowers in the north report a good harvest & low prices.\nRain came late.\nRed\nWhite",
        "Oak\nBarrels are made of oak. <p> is a tag.",
        "",
        "",
    ]


def test_very_long_pages_and_no_pages(spark, labeller):
    long = "<nav><a href=1>Home</a></nav><article>" + "<p>some words here</p>" * 20000 + "</article><footer>end</footer>"
    assert P.main_texts([long, "<article><p>" + "word " * 300000], labeller) == ["\n".join(["some words here"] * 20000), " ".join(["word"] * 300000)]
    assert P.extract_pages(spark.createDataFrame([], "page_id long, url string, html string, text string")).isEmpty()


def test_unclosed_and_misplaced_tags():
    blocks = page_blocks("</div><p>a<b>b<p>c</b></p></section><table><tr><td>d<td>e</table>f<textarea>g</textarea>&am; h<br>i")
    assert [b.text for b in blocks] == ["ab", "c", "d", "e", "f&am; h i"]
    assert [b.path[-1][0] if b.path else "" for b in blocks] == ["p", "p", "td", "td", ""]


def test_gradients_match_small_changes():
    rng = np.random.default_rng(1)
    net = SequenceLabeller(3, 2, seed=1)
    for way in net.ways:
        way.inputs, way.states, way.bias = (p.astype(np.float64) for p in (way.inputs, way.states, way.bias))
    from caskbook.llm.recurrent import _steps

    x, lengths = rng.normal(size=(7, 3)), np.array([2, 4, 1])
    for way, back in zip(net.ways, (False, True)):
        tape: list = []
        way.run(x, _steps(lengths, back), tape)
        wanted = rng.normal(size=(7, 2))
        slopes = way.gradients(x, tape, wanted)
        for values, slope in zip((way.inputs, way.states, way.bias), slopes):
            for at in np.ndindex(values.shape):
                value = values[at]
                ends = []
                for step in (1e-5, -1e-5):
                    values[at] = value + step
                    ends.append((way.run(x, _steps(lengths, back)) * wanted).sum())
                values[at] = value
                assert slope[at] == pytest.approx((ends[0] - ends[1]) / 2e-5, abs=1e-6)
