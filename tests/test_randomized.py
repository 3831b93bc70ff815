"""Randomized comparisons with brute-force versions written in the tests."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date

from test_csv import check

from voltarc.operators.merge import merge_comparable
from voltarc.schemas import ANALOG_EVENT, ANALOG_READING_COLUMNS


def random_field(rnd: random.Random, kind: str) -> str:
    choice = rnd.random()
    if choice < 0.1:
        return ""
    if choice < 0.15:
        return '""'
    if kind == "code":
        body = "".join(rnd.choice("AEN6x ,\"Б-") for _ in range(rnd.randint(1, 30)))
        if '"' in body or "," in body or rnd.random() < 0.3:
            return '"' + body.replace('"', '""') + '"'
        return body
    if choice < 0.2:
        return rnd.choice(["n/a", "1.5", "2025-10-26T00:00:00", " 7", "99999", "-40000", "NaN"])
    if kind == "float":
        return f"{rnd.uniform(-400, 400):.4f}"
    return str(rnd.randint(-5, 2_000_000_000) if kind == "int" else rnd.randint(-40000, 40000))


def random_line(rnd: random.Random) -> str:
    kinds = ["int", "int", "int", "float", "small", "small", "small", "small", "code"]
    n = rnd.choice([9] * 8 + [7, 8, 10])
    fields = [random_field(rnd, kinds[i] if i < 9 else "code") for i in range(n)]
    line = ",".join(fields)
    if rnd.random() < 0.1:
        line += "\r"
    if rnd.random() < 0.03:
        line = ""
    if rnd.random() < 0.03:
        line = line + ',"open'
    return line


def test_random_lines_match_brute_force(spark):
    rnd = random.Random(20251026)
    rows = [("r.csv", i + 1, random_line(rnd)) for i in range(400)]
    check(spark, rows)


def _key(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return 0.0 if value == 0.0 else value
    return value


def _code(c):
    if c is None:
        return None
    t = c.rstrip(" ")
    return t.ljust(25) if len(t) < 25 else t


def test_random_merge_matches_brute_force(spark):
    # Small value domains make repeats, NULLs, NaNs and signed zeros collide often.
    rnd = random.Random(7)
    day = date(2025, 10, 27)

    def reading():
        data = rnd.choice([None, float("nan"), 0.0, -0.0, 1.5, 2.5])
        code = rnd.choice([None, "a", "a  ", " a", "A", "x" * 26, "x" * 26 + " "])
        return (rnd.choice([None, 1, 2]), 476000, rnd.choice([1, 2]), data, 0, 1, rnd.choice([1, 2]), 0, code,
                rnd.choice([10, 80]), day)

    event = [reading() for _ in range(300)]
    state = [reading() for _ in range(300)]
    got = merge_comparable(spark.createDataFrame(event, ANALOG_EVENT), spark.createDataFrame(state, ANALOG_EVENT),
                           ANALOG_READING_COLUMNS).collect()

    def normal(r):
        r = list(r)
        r[8] = _code(r[8])
        return tuple(_key(v) for v in r)

    expected = set(normal(r) for r in event + state)
    got_keys = Counter(normal(tuple(r)) for r in got)
    assert set(got_keys) == expected
    assert all(n == 1 for n in got_keys.values())
