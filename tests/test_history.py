"""Histories of signals against plain loops over made-up readings, with gaps, ties, repeated and late rows."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from voltarc.operators import history
from voltarc.schemas import ANALOG_EVENT

DAY = 86400
EPOCH = datetime(1970, 1, 1)
SCHEMA = "sub_sys int, num_sign int, time int, data float"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(8)
    made = [(10, r.choice([1, 1, 1, 2, 3]), r.randrange(6) * DAY + r.choice([0, 3600, r.randrange(DAY)]), float(r.choice([-1, 0, 0, 1, 2]))) for _ in range(500)]
    made += [(10, 4, 5 * DAY, 1.0), (80, 1, 100, 2.0), (80, 1, 5 * DAY, 2.0), (80, 1, 5 * DAY + 1, -3.0)]
    made += [(10, None, 5, 1.0), (10, 1, 7, None), (10, 1, 8, math.nan), (10, 5, None, 1.0)]
    return made + made[:60]


def seconds(rows, pick=max):
    """Per signal the ordered (time, value) of its readings, one for each second."""
    found = defaultdict(lambda: defaultdict(list))
    for sub, sign, time, data in rows:
        if None not in (sign, time, data) and not math.isnan(data):
            found[sub, sign][time].append(data)
    return {signal: sorted((t, pick(v)) for t, v in times.items()) for signal, times in found.items()}


def got(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_hourly_snapshot(spark, rows):
    first, last = EPOCH + timedelta(days=1), EPOCH + timedelta(days=3)
    want = []
    for signal, values in seconds(rows).items():
        for hour in range(DAY, 3 * DAY + 1, 3600):
            if before := [v for v in values if v[0] <= hour]:
                want.append((*signal, EPOCH + timedelta(seconds=hour), before[-1][1], hour - before[-1][0]))
    assert got(history.hourly_snapshot(spark.createDataFrame(rows, SCHEMA), first, last)) == sorted(want, key=str)


@pytest.mark.parametrize("slice_seconds", [DAY, 5000])
def test_change_log(spark, rows, slice_seconds):
    whole = [r for r in rows if r[3] is None or not math.isnan(r[3])]
    want = []
    for signal, values in seconds(rows).items():
        changes = [(t, a, b) for (_, a), (t, b) in zip(values, values[1:]) if a != b]
        ends = [t for t, _, _ in changes[1:]] + [None]
        want += [(*signal, *c, None if end is None else end - c[0]) for c, end in zip(changes, ends)]
    assert got(history.change_log(spark.createDataFrame(whole, SCHEMA).repartition(5), slice_seconds)) == sorted(want, key=str)


@pytest.mark.parametrize("slice_seconds", [DAY, 5000])
def test_excursions(spark, rows, slice_seconds):
    low, high = -0.5, 1.0
    far = lambda v: max(low - v, v - high)
    want = []
    for signal, values in seconds(rows, lambda v: max(v, key=lambda x: (far(x), x))).items():
        run = []
        for t, v in [*values, (None, 0.0)]:
            if far(v) > 0:
                run.append((t, v))
            elif run:
                want.append((*signal, run[0][0], t, len(run), max((v for _, v in run), key=lambda x: (far(x), x))))
                run = []
    banded = spark.createDataFrame([(*r, low, high) for r in rows], SCHEMA + ", low double, high double")
    assert got(history.excursions(banded, slice_seconds)) == sorted(want, key=str)


def test_energy_by_hour(spark, rows):
    want = defaultdict(lambda: [0, 0.0])
    for signal, values in seconds(rows).items():
        for (a, v), (b, _) in zip(values, values[1:]):
            for hour in range(a - a % 3600, b, 3600):
                part = min(b, hour + 3600) - max(a, hour)
                want[(*signal, EPOCH + timedelta(seconds=hour))][0] += part
                want[(*signal, EPOCH + timedelta(seconds=hour))][1] += part * v / 3600
    found = {tuple(r)[:3]: tuple(r)[3:] for r in history.energy_by_hour(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == want.keys()
    assert all(found[k][0] == n and found[k][1] == pytest.approx(mwh, abs=1e-9) for k, (n, mwh) in want.items())


def test_daily_mean_does_not_depend_on_order(spark):
    r = random.Random(9)
    rows = [(r.randrange(DAY), 0, 1, r.choice([1e-30, 0.1, 3.3, -7.7e5, 2.5e30, 0.0, -0.0]) * r.random(), 0, 0, 1, 0, "A", 10, None) for _ in range(400)]
    rows += [(5, 0, 2, 1.0, 0, 0, 1, 0, "A  ", 10, None), (5, 0, 2, 1.0, 0, 0, 1, 0, "A", 10, None), (6, 0, 2, math.inf, 0, 0, 1, 0, "A", 10, None), (DAY, 0, 2, 4.0, 0, 0, 1, 0, None, 10, None)]
    readings = spark.createDataFrame(rows, ANALOG_EVENT)
    results = {tuple(got(history.daily_figures(readings.repartition(n)))) for n in (1, 3, 7)}
    assert len(results) == 1
    found = {(x[1], str(x[2])): x[3:] for x in results.pop()}
    stored = [x.data for x in readings.where("num_sign = 1").distinct().collect()]
    assert found[1, "1970-01-01"][0] == len(stored) and found[1, "1970-01-01"][3] == pytest.approx(math.fsum(stored) / len(stored), rel=1e-12)
    assert found[2, "1970-01-01"] == (1, 1.0, 1.0, 1.0) and found[2, "1970-01-02"] == (1, 4.0, 4.0, 4.0)
