"""Removal of repeated byte strings against a brute-force version."""

import random

import numpy as np

from voltarc.llm.substrings import merged_groups, remove_repeated_bytes


def expected(rows, length):
    first = {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            first.setdefault(data[k : k + length], (doc, k))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - length + 1):
            if first[data[k : k + length]] < (doc, k):
                gone[k : k + length] = True
        spans = int((gone[:-1] & ~np.r_[False, gone[:-1]][: len(data)]).sum())
        out.append((doc, len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out)


def test_matches_brute_force(spark):
    r = random.Random(9)
    for length in (100, 13):
        pool = ["".join(r.choice("ab é\n") for _ in range(r.randint(length // 2, 3 * length))) for _ in range(7)]
        rows = [(k * 11 % 61, "".join(r.choice([r.choice(pool), str(r.random()), r.choice(pool)[5:]]) for _ in range(r.randint(0, 6)))) for k in range(60)]
        rows += [(70, None), (71, ""), (72, rows[4][1]), (73, "a" * 3000), (74, "xy" * 200), (75, rows[4][1] + "!")]
        docs = spark.createDataFrame([(*x, "extra") for x in rows], "doc_id long, text string, key string")
        got = sorted((*x[:4], bytes(x[4])) for x in remove_repeated_bytes(docs, length).collect())
        assert got == expected(rows, length)


def test_repeated_rows(spark):
    text = "".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "short")], "doc_id long, text string")
    assert sorted((str(x.doc_id), x.n_removed) for x in remove_repeated_bytes(docs).collect()) == [("1", 0), ("1", 0), ("2", 0), ("None", len(text))]
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def test_groups_of_equal_next_letters():
    texts = [b"banana", b"ananas", b"bandana", b"nab"] * 9000
    letters = np.concatenate([[*t, 256 + k] for k, t in enumerate(texts)]).astype(np.int32)
    bounds = np.r_[0, np.cumsum([len(t) + 1 for t in texts])]
    groups = merged_groups(letters, bounds, 3)
    seen = {}
    for k in range(0, 5000):
        seen.setdefault(tuple(letters[k : k + 3]) if 256 not in letters[k : k + 1] else k, set()).add(groups[k])
    plain = {g: v for g, v in seen.items() if isinstance(g, tuple) and max(g) < 256}
    assert all(len(v) == 1 for v in plain.values()) and len(set.union(*plain.values())) == len(plain)
