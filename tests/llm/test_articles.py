"""Main texts of made-up pages: by their markup, and by what the pages of a host share."""

import random

from voltarc.llm import articles
from voltarc.llm.articles import extract_articles, text_of_page

MARKED = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style></head><body class="with-sidebar"><header><h1>Site</h1></header>
<nav><ul><li><a href="/a>b">Home</a><li>News</ul></nav><div class="cookie-notice"><p>We use cookies</p></div><!-- <p>old</p> -->
<main><article><header><h1>Big&nbsp;news</h1></header><p><b>First &lt;b&gt;
 line<br>next<p>Second<script>var t="</p>";</script> one</p><table><tr><td>a<td>b</table><div class='ad'>Buy<div>now</div></div><form><label>Mail</label></form>
<p hidden>gone</p><ul><li>x<li>y</ul></article><section id="comments"><article>Nice!</article></section></main><aside>More</aside><footer>&copy; me</footer></body>"""


def test_markup():
    assert text_of_page(MARKED) == (["Big news", "First <b> line next", "Second one", "a b", "x", "y"], True)
    assert text_of_page("<nav>menu<main>text") == (["text"], True)
    assert text_of_page("<p>a<p class=ads>b<p>c <b>d</b>e <!-- open") == (["a", "c de"], False)
    assert text_of_page("a < b & c <3 <div") == (["a < b & c <3"], False)
    assert text_of_page("") == ([], False)
    assert text_of_page("<div>" * 50_000 + "deep" + "</div>" * 50_000) == (["deep"], False)
    assert len(text_of_page("<p>" + "word " * 300_000)[0][0]) == 1_499_999


def site(count, wrap):
    """Pages with unique bodies between the same menu and closing words."""
    r = random.Random(4)
    body = lambda: " ".join(str(r.random()) for _ in range(30))
    made = [(body(), body()) for _ in range(count)]
    menu = "".join(f"<div>{x}</div>" for x in "Home News Sport Weather Culture Science Travel Contact us".split())
    return [("\n\n".join(m), menu + wrap.format(f"<p>{m[0]}</p><div>{m[1]}</div>") + "<div>All rights are reserved by the owners of this site</div>") for m in made]


def test_template_text_of_hosts(spark, monkeypatch):
    plain, declared = site(12, "{}"), site(12, "<article>{}<p>You have reached the end of this story, read another one</p></article>")
    quote = "<p>one passage of ten words that only some pages quote</p>"
    rows = [(k, f"http://Plain.test/{k}", page + quote * (k < 4)) for k, (_, page) in enumerate(plain)]
    rows += [(100 + k, f"http://marked.test/{k}", page) for k, (_, page) in enumerate(declared)]
    rows += [(200, "http://plain.test/copy", plain[0][1] + quote)] * 30 + [(201, None, plain[0][1]), (202, "http://plain.test/", None), (203, "http://plain.test/x", ""), (204, "http://lone.test/", plain[0][1])]
    pages = spark.createDataFrame([(*x, "h", "t") for x in rows], "page_id long, url string, html string, host string, text string").repartition(4)
    end = "\n\n" + quote[3:-4]
    menu = "Home\n\nNews\n\nSport\n\nWeather\n\nCulture\n\nScience\n\nTravel\n\nContact\n\nus\n\n"
    whole = menu + plain[0][0] + "\n\nAll rights are reserved by the owners of this site"
    want = {k: text + end * (k < 4) for k, (text, _) in enumerate(plain)} | {100 + k: text for k, (text, _) in enumerate(declared)}
    want |= {200: plain[0][0] + end, 201: whole, 202: "", 203: "", 204: whole}
    for size in (8 << 20, 3000):  # the second deals each host's pages over several arrays
        monkeypatch.setattr(articles, "SHELF_CHARS", size)
        got = extract_articles(pages).collect()
        assert len(got) == len(rows)
        assert all(r.text == want[r.page_id] and r.n_chars == len(r.text) for r in got)
    assert extract_articles(pages.limit(0)).count() == 0
