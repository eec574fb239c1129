import re
import time

import pytest

from spotline.llm.html_text import extract_main_text, fit_model, main_text, parse_page
from spotline.llm.page_examples import LABELLED_PAGES


@pytest.fixture(scope="module")
def model():
    return fit_model()


def test_learns_its_examples(model):
    for source in LABELLED_PAGES:
        page = parse_page(source, labelled=True)
        assert [p > 0.5 for p in model.marginals(page)[0]] == [bool(m) for m in page.marks]


def test_marginals_match_enumeration(model):
    page = parse_page("<body><div class=ad><p>x</p></div><article><p>y</p></article>")
    n, total, main = len(page.parents), 0.0, [0.0] * len(page.parents)
    for states in range(1 << n):
        on = [states >> i & 1 for i in range(n)]
        score = sum(model.own[f] for i in range(n) if on[i] for f in page.features[i])
        score += sum(model.tie for i in range(1, n) if on[i] == on[page.parents[i]])
        weight = 2.718281828459045 ** score
        total += weight
        main = [m + weight * s for m, s in zip(main, on)]
    assert model.marginals(page)[0] == pytest.approx([m / total for m in main])


# A page made up for the test, with parts of every kind that is no main text.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="post-page"><header><h1>Site</h1>
</header><nav><ul><li><a href="/a>b">A</a></li></ul></nav><script>var t="<article><p>no</p></article>";</script>
<div class="cookie-banner">Cookies!</div><div class="wrap"><article><h1>Title &amp; more</h1><p>One<br>two&nbsp;<b>th</b>ree
   <!-- <p>hidden</p> --> &lt;four&gt; &amp;lt;</p><p>Next<p>Unclosed <i>tags<ul><li>a<li>b</ul><div class="ad">Buy</div>
<form><label>Name</label><textarea>t</textarea></form><div id="comments"><div class="comment-content"><p>Nice.</p></div>
</div><p>5 < 6 and so on</p></article></div><aside>Side</aside><footer>Foot</footer></body></html>"""


def test_main_text(model):
    assert main_text(PAGE, model).split("\n") == [
        "Title & more", "One two three <four> &lt;", "Next", "Unclosed tags", "a", "b", "5 < 6 and so on"]
    assert [main_text(t, model) for t in (None, "", "<p>", "</p></div>", "<script>x")] == [""] * 5
    assert main_text("<div>" * 3000 + "deep", model) == "deep"


def test_odd_markup_loses_no_text(model):
    """Pages made up for the test."""
    assert main_text('<article><svg class="i"/><p data-main="home">One</p></article>', model) == "One"
    assert main_text("<article><p class=a' >One</p><p>it's</p></article>", model) == "One\nit's"
    assert main_text('<article><header class="entry-header"><h1>Title</h1></header><p>One.</p></article>', model) == "Title\nOne."
    menu = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Start", "News", "Shop", "About us"))
    page = f'<div class="c1"><ul>{menu}</ul></div><div class="c2"><h1>Fog</h1><p>Fog came in. It stayed.</p></div>'
    assert main_text(page, model) == "Fog\nFog came in. It stayed."
    assert main_text("<p>One</p>text <a href=", model) == "One\ntext"
    assert main_text("<p>One</p><!-- a > b", model) == "One"


def test_open_tags_and_deep_nesting_take_little_time(model):
    began = time.process_time()
    assert main_text("<a " * 50_000, model) == ""
    assert main_text("<span>" * 20_000 + "deep" + "</b>" * 20_000, model) == "deep"
    assert time.process_time() - began < 5


def test_tables(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    import html
    for r in pages.collect():
        article = re.search("<article>(.*)</article>", r["html"] or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        blocks = [" ".join(html.unescape(re.sub(r"<br>", " ", b).replace("<b>", "")).split()) for b in blocks]
        assert got[r["page_id"]] == "\n".join(b for b in blocks if b)
    assert extract_main_text(pages.limit(0)).count() == 0
