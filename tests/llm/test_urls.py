"""URL parts, rules and templates on rows with known answers."""

from voltarc.llm.urls import DOMAIN_RULES, filter_urls, template_verdicts, visible_text

CASES = {
    "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "https://example.net": ("example.net", "", None, "allow"),
    "https://example.net/": ("example.net", "/", "net/", "block"),
    "x://planet/en/": ("planet", "/en/", None, "allow"),
    "x://m.example.com/de/#a": ("m.example.com", "/de/", "example.com/de/", "block"),
    "x://example.com/de": ("example.com", "/de", None, "allow"),
    "x://a.org/fr/b://c": ("a.org", "/fr/b://c", "org/fr/", "allow"),
    "x://a.org?/fr/": ("a.org", "", None, "allow"),
    "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"), "://É/É": ("É", "/É", None, "allow"),
    "x://a.org/" + "a/" * 3000: ("a.org", "/" + "a/" * 3000, None, "allow"),
}


def test_rules(spark):
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(CASES)] * 2, "page_id long, url string, host string")
    got = filter_urls(pages, DOMAIN_RULES).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == sorted([(k, *want) for k, want in enumerate(CASES.values())] * 2, key=lambda r: r[0])
    assert filter_urls(pages.limit(0), []).count() == 0


def test_templates_follow_their_labels(spark):
    rows = [("h", f"/shop/{k}", 1 if k % 2 else None) for k in range(0, 60)] + [("h", f"/win/{k}.html", None if k % 10 == 0 else 1) for k in range(60)]
    rows += [("h", f"/news/{k}", None) for k in range(60)] + [("other", "/win/1", None)]
    judged = template_verdicts(spark.createDataFrame(rows, "host string, path string, label int")).collect()
    blocked = {(r.host, r.path.split("/")[1]) for r in judged if r.blocked}
    assert ("h", "win") in blocked and ("h", "news") not in blocked and ("other", "win") not in blocked
    assert len(judged) == len(rows)


def test_branches_may_differ_far_below_the_host(spark):
    deep = "/a/b/c/d/e/f/g/h/i/j"
    rows = [("h", f"{deep}/{branch}/{k}", label) for branch, label in (("win", 1), ("news", 0)) for k in range(30)]
    judged = template_verdicts(spark.createDataFrame(rows, "host string, path string, label int")).collect()
    assert {(r.path.split("/")[-2], r.blocked) for r in judged} == {("win", True), ("news", False)}


def test_visible_text():
    page = "<title>t</title><nav><a>menu</a></nav><script>var a='</p>'</script><!-- x --><article>R&amp;D <b>a</b>b<p>next</article><footer>f</footer>"
    assert [x for x in visible_text(page).split("\n") if x] == ["R&D ab", "next"]
    assert visible_text("<nav>menu<main>text").split() == ["text"]
    assert visible_text("a < b <!-- open").split() == ["a", "<", "b"]


def test_templates_learn_from_texts_and_url_words(spark):
    # Made-up pages: on one host nearly all texts are poor, on another one text is, and one host names spam.
    good, poor = (f"<p>{' '.join(f'word{k}' for k in range(n))}</p>" for n in (40, 3))
    rows = [(k, f"x://thin.test/a/{k}", good if k == 0 else poor) for k in range(20)]
    rows += [(k, f"x://fine.test/a/{k}", poor if k == 20 else good) for k in range(20, 40)]
    rows += [(k, f"x://www.free-bets.test/a/{k}", good) for k in range(40, 60)] + [(k, f"x://unread.test/a/{k}", None) for k in range(60, 80)]
    got = filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), DOMAIN_RULES).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {*range(20), *range(40, 60)} and len(got) == len(rows)
