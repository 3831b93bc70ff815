"""Resampling against a version that counts word runs one by one."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

from voltarc.llm.resample import nth_greatest, resample

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[k : k + n]).encode()) % 10000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def expected(docs, target, percent, least):
    of_docs, of_target = Counter(), Counter()
    for _, text in docs:
        of_docs.update(runs(text)[1])
    for text in target:
        of_target.update(runs(text)[1])
    s_all, t_all = sum(of_docs.values()), sum(of_target.values())
    gain = lambda b: math.floor(1000 * math.log((of_target[b] + 1) * (s_all + 10000) / ((of_docs[b] + 1) * (t_all + 10000))))
    rows = []
    for doc, text in docs:
        n, found = runs(text)
        h = int(sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    able = sorted((r for r in rows if r[5] >= least and r[0] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


def test_matches_brute_force(spark):
    r = random.Random(3)
    draw = lambda n: " ".join(r.choice(["a", "B", "ça", "d-e", "f7", "日本", "x" * 70]) for _ in range(n))
    docs = [(k * 7 - 60, draw(r.randint(0, 60))) for k in range(90)] + [(1000, None), (1001, ""), (None, draw(50)), (1002, "Ab " * 5000), (1003, "z" * 100_000)]
    docs += [docs[5]] * 20  # repeated rows, some of them at the cutoff
    target = [draw(30), None, "ça ça", ""]
    docs_df = spark.createDataFrame([(*x, 5) for x in docs], "doc_id long, text string, score int").repartition(3)
    target_df = spark.createDataFrame([(x,) for x in target], "text string")
    for percent, least in ((5, 20), (40, 3), (100, 0)):
        got = Counter(map(tuple, resample(docs_df, target_df, percent, least).collect()))
        assert got == expected(docs, target, percent, least)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resample(docs.limit(0), docs).count() == 0
    assert [(r.n_features, r["rank"]) for r in resample(docs, docs.limit(0), 100, 1).collect()] == [(6, 1)]


def test_nth_greatest_over_the_whole_range(spark):
    values = [-(2**63), -5, -5, 0, 3, 3, 3, 2**63 - 1]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert [nth_greatest(rows, "v", n)[0] for n in range(1, 9)] == sorted(values, reverse=True)
