from itertools import product

import numpy as np
import pytest

from tallyback.llm.page_text import content_side, main_text, page_texts

ARTICLE = "<h1>Bridge&nbsp;opens</h1><p>The bridge &amp; its road\n opened <b>today</b>.<br>Many came.<p>Short.</p><ul><li>One<li>Two</ul>"
EXPECTED = "Bridge opens\n\nThe bridge & its road opened today. Many came.\n\nShort.\n\nOne\n\nTwo"


def test_cut_has_the_least_cost_of_all_labellings():
    draw = np.random.default_rng(5)
    for _ in range(80):
        size = 7
        evidence = draw.normal(0, 1, size).round(2).tolist()
        edges = {(a, b): round(float(draw.uniform(0, 1)), 2) for a in range(size) for b in range(a + 1, size) if draw.random() < 0.4}

        def cost(side, evidence=evidence, edges=edges):
            return sum(-e for e, s in zip(evidence, side, strict=True) if s) + sum(c for (a, b), c in edges.items() if side[a] != side[b])

        assert abs(cost(content_side(evidence, edges)) - min(map(cost, product([False, True], repeat=size)))) < 1e-9


def test_everything_around_an_article_goes():
    html = f"""<!DOCTYPE html><html><head><title>Title</title><style>p {{}}</style><script>var a = "</p><p>code";</script></head><body>
    <header><a href="/">Site name</a></header><nav><ul><li><a href="/a">News</a></li></ul></nav>
    <div class="cookie-notice"><p>We use cookies to make this site work better for all of our readers.</p></div><!-- <p>remark</p> -->
    <main><article><header>{ARTICLE}</header><div class="ad"><p>Buy a new car now, the best cars are here, come and see.</p></div>
    <p>The last paragraph has rather more to say about the matter.</p><form><label>Mail</label><input><button>Send</button></form></article>
    <aside><p>Other stories that you may like to read as well today.</p></aside>
    <section id="comments"><h2>Comments</h2><p>I went there and it was a very nice bridge, thank you all.</p></section></main>
    <footer>&copy; Site</footer></body></html>"""
    assert main_text(html) == f"{EXPECTED}\n\nThe last paragraph has rather more to say about the matter."


def test_pages_without_article_elements():
    long = "This paragraph is long enough to look like the text of an article, with several clauses."
    html = f'<body><div id="menu"><a href="/">Home</a> <a href="/b">More</a></div><div class="post"><h2>Head</h2><p>{long}</p><p>Yes.</p><p>{long}</p></div><div class="footer">All rights</div>'
    assert main_text(html) == f"Head\n\n{long}\n\nYes.\n\n{long}"


def test_odd_pages_have_defined_texts(spark):
    deep = "<div>" * 3000 + "<p>Some words deep inside of the page, as a paragraph.</p>"
    rows = [(1, None), (2, ""), (3, "<nav>Menu</nav>"), (None, f"<article>{ARTICLE}</article><foo"), (5, deep), (5, f"<article>{'<p>word word</p>' * 20_000}")]
    pages = spark.createDataFrame([(i, f"u{i}", h, "other") for i, h in rows], "page_id long, url string, html string, text string")
    found = [(r.page_id, r.text, r.n_chars) for r in page_texts(pages).collect()]
    texts = ["", "", "", EXPECTED, "Some words deep inside of the page, as a paragraph.", "\n\n".join(["word word"] * 20_000)]
    assert found == [(i, t, len(t)) for (i, _), t in zip(rows, texts, strict=True)]
    assert page_texts(pages.limit(0)).collect() == []


LONG = "This paragraph is long enough to look like the text of an article, with several clauses."


@pytest.mark.parametrize("head", ["<article>", ""])
@pytest.mark.parametrize("wrapper", ['div class="site right-sidebar"', 'div class="section-social-science"', 'div class="ad-hoc-report"', 'div id="search-for-life"', "form"])
def test_a_wrapper_around_the_whole_article_does_not_condemn_it(wrapper, head):
    article = f"{head}<h1>Bridge opens</h1><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p>{head.replace('<', '</')}"
    comments = '<div class="kommentare"><p>I went there and it was a very nice bridge.</p></div><p class="c17">&copy; 2021 Site</p>'
    html = f'<body><{wrapper}><div class="menu"><a href="/">Home</a></div>{article}{comments}</{wrapper.split()[0]}></body>'
    assert main_text(html) == f"Bridge opens\n\n{LONG}\n\n{LONG}\n\n{LONG}"


def test_comments_longer_than_the_article_go():
    comments = "".join(f'<article class="comment"><p>Comment {k}: I went there and it was a very nice bridge.</p></article>' for k in range(30))
    assert main_text(f'<body><div><h1>Bridge opens</h1><p>{LONG}</p></div><div id="comments">{comments}</div></body>') == f"Bridge opens\n\n{LONG}"
