"""Groups of near copies against brute force."""

import random
import re

import pytest

from voltarc.llm import near
from voltarc.llm.near import components, near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {k: shingles(t) for k, t in rows}
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[b] < group[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    return sorted((k, len(s), group[k], group[k] == k) for k, s in sets.items())


@pytest.mark.parametrize("block_sets", [256, 5])
def test_matches_brute_force(spark, monkeypatch, block_sets):
    monkeypatch.setattr(near, "_BLOCK_SETS", block_sets)
    r = random.Random(2)
    base = [[r.choice("abcdefghijklmnopqrstuvwxyz") * r.randint(1, 3) for _ in range(r.choice([3, 6, 30, 200]))] for _ in range(12)]
    rows = []
    for k in range(140):
        words = list(r.choice(base[:8] if k % 3 else base[:1]))
        for _ in range(r.choice([0, 0, 1, 2, 5])):
            words[r.randrange(len(words))] = r.choice(["NEW", "é", "x"])
        rows.append((k * 7 % 141, " ".join(words)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "one"), (204, "ONE "), (205, "one one"), (206, "w " * 40000), (207, "w " * 7)]
    docs = spark.createDataFrame([(*x, "extra") for x in rows], "doc_id long, text string, node string")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == expected(rows)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    got = [tuple(r) for r in near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, 1, 1, True), (1, 1, 1, True), (None, 1, None, True), (None, 0, None, True)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(99, 98), (98, 98)], "a long, b long")
    assert {r.node: r.label for r in components(links).collect()} == {k: 0 for k in range(61)} | {98: 98, 99: 98}
