"""Benchmark matches against a brute-force version."""

import random
import re

from voltarc.llm.leaks import find_leaks

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window):
    out = []
    for doc, text in docs:
        own, hit, names, longest = words(text), set(), set(), 0
        for name, item in items:
            item = words(item)
            width = min(window, len(item))
            for j in range(len(item) - width + 1) if item and name is not None else ():
                for p in range(len(own) - width + 1):
                    if own[p : p + width] == item[j : j + width]:
                        hit.update(range(p, p + width))
                        names.add(str(name))
                        k = width
                        while p + k < len(own) and j + k < len(item) and own[p + k] == item[j + k]:
                            k += 1
                        longest = max(longest, k)
        out.append((doc, len(own), len(hit), sorted(names), longest or None))
    return sorted(out)


def test_matches_brute_force(spark):
    r = random.Random(5)
    draw = lambda n: " ".join(r.choice(["a", "B", "ça", "d-e", "f7"]) for _ in range(n))
    items = [(k, draw(r.randint(1, 30))) for k in range(12)] + [(12, None), (13, "?!"), (14, ""), (None, draw(9)), (0, draw(12)), (15, "zebra")]
    docs = [(k, draw(r.randint(0, 60)) + " " + (r.choice(items)[1] or "") + " " + draw(3)) for k in range(40)]
    docs += [(40, None), (41, ""), (42, docs[0][1]), (43, docs[0][1] * 3), (44, "a " * 5000)]
    docs_df = spark.createDataFrame([(*x, "extra") for x in docs], "doc_id long, text string, item_id string")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (1 << 20, 150):
        found = find_leaks(docs_df, items_df, 6, ["doc_id"], part_bytes)
        got = sorted((x.doc_id, x.n_words, x.n_hit, x["items"], x.longest_match) for x in found.collect())
        assert got == expected(docs, items, 6)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(x.n_words, x.n_hit) for x in find_leaks(docs, none).collect()] == [(3, 0)]
    assert find_leaks(docs.limit(0), none).count() == 0


def test_long_runs_of_equal_words(spark):
    docs = spark.createDataFrame([(1, "0 " * 100_000), (2, "x " + "0 " * 499 + "y"), (3, "0 1 " * 50_000)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "0 " * 500), (2, "1 0 " * 250), (3, "z " + "0 " * 30)], "item_id long, text string")
    got = {x.doc_id: (x.n_hit, x["items"], x.longest_match, x.longest_at) for x in find_leaks(docs, items).collect()}
    assert got == {1: (100_000, ["1", "3"], 500, 0), 2: (499, ["1", "3"], 499, 1), 3: (100_000, ["2"], 500, 1)}
