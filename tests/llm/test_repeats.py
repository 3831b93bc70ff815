"""Removal of repeated passages against a brute-force version."""

import random
import re

from voltarc.llm.repeats import remove_repeats

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, width):
    seen: dict[tuple, int] = {}
    for doc, text in rows:
        words = WORDS.findall(text or "")
        for i in range(len(words) - width + 1):
            key = tuple(words[i : i + width])
            seen[key] = min(seen.get(key, doc), doc)
    out = []
    for doc, text in rows:
        words = WORDS.findall(text or "")
        gone = {k for i in range(len(words) - width + 1) if seen[tuple(words[i : i + width])] < doc for k in range(i, i + width)}
        out.append((doc, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def made_up_texts(seed):
    """Random words with passages that some texts share."""
    r = random.Random(seed)
    passages = [" ".join(r.choice(["été", "of", "the", "x", "lorem"]) for _ in range(r.randint(5, 40))) for _ in range(6)]
    rows = [(k, "".join(r.choice([r.choice(passages), str(r.random()), " a b", "q " * r.randint(0, 20)]) + r.choice([" ", "\n", "\t  "]) for _ in range(r.randint(0, 12)))) for k in range(60)]
    return rows + [(60, None), (61, ""), (62, "   "), (63, rows[3][1]), (64, rows[3][1]), (65, "word " * 30000)]


def test_matches_brute_force(spark):
    for width in (13, 4):
        rows = made_up_texts(width)
        docs = spark.createDataFrame([(*x, "extra") for x in rows], "doc_id long, text string, key string")
        assert sorted(map(tuple, remove_repeats(docs, width).collect())) == expected(rows, width)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (None, "a b")], "doc_id long, text string")
    got = [(r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, 0), (1, 0), (2, 20), (None, 20), (None, 0)], key=str)
    assert remove_repeats(docs.limit(0)).count() == 0
