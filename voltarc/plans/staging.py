"""Staging jobs: typed event, state and page-index tables per subsystem and load day.

Each staging shape first builds its tables as DataFrames (``*_tables``), then
``write_staging`` writes every kind once, even when several shapes feed it
(the daily run stages subsystems 10 and 80 in one write per kind). Rows that
cannot be stored go to the quarantine. Every staged (sub_sys, load_day) of a
run ends up holding exactly that run's rows, empty when it has none, so a
rerun replaces exactly the days it covers.

The readings may be real data or a stand-in day built by ``plans.grid_jobs``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.grid import hourly_pages
from ..operators.staging import (
    distinct_time_pages,
    event_to_state,
    split_by_code,
    split_discrete,
    state_to_event,
    with_hour_page,
)
from ..profiles import ANALOG, ANALOG_PAGE_STEP, DISCRETE
from ..schemas import ANALOG_READING_COLUMNS, DISCRETE_READING_COLUMNS, PAGE_INDEX
from ..session import read_once, run_together
from ..sources.layout import EVENT, PAGES, STATE
from ..sources.staged import run_keys_of, write_quarantine, write_stage

ANALOG_EVENT_COLUMNS = ANALOG_READING_COLUMNS + ["sub_sys", "load_day"]
DISCRETE_EVENT_COLUMNS = DISCRETE_READING_COLUMNS + ["sub_sys", "load_day"]
PAGE_COLUMNS = [f.name for f in PAGE_INDEX.fields]


@dataclass
class StagingTables:
    """The tables one staging shape produces for the (sub_sys, load_day) keys of its input."""

    family: str
    keys: set[tuple[int, date]]
    tables: dict[str, tuple[DataFrame, set]] = field(default_factory=dict)
    quarantine: dict[str, DataFrame] = field(default_factory=dict)


def _keys(rows: DataFrame, sub_systems: Iterable[int], days: Iterable[date] | None) -> set[tuple[int, date]]:
    """The loads that a run replaces: every subsystem on every given day, or those that have rows."""
    return run_keys_of(rows) if days is None else {(s, d) for s in sub_systems for d in days}


def analog_event_tables(readings: DataFrame, sub_sys: int = 10, page_copy_to: int | None = 80,
                        step: int = ANALOG_PAGE_STEP, days: Iterable[date] | None = None) -> StagingTables:
    """Event-first staging: events, state (on-page events) and the page index derived from them.

    The page index is also copied to ``page_copy_to`` for the same days.
    ``days`` names the load days that are replaced, also those without rows;
    by default they are the days found in ``readings``, which takes one more read.
    """
    rows = readings.where(F.col("sub_sys") == sub_sys).select(*ANALOG_EVENT_COLUMNS)
    keys = _keys(rows, [sub_sys], days)
    good, bad = split_by_code(rows)
    pages = distinct_time_pages(good, step).select(*PAGE_COLUMNS)
    page_keys = set(keys)
    if page_copy_to is not None:
        page_keys |= {(page_copy_to, d) for _, d in keys}
        # One distinct, emitted under both subsystems.
        both = F.explode(F.array(F.col("sub_sys"), F.lit(page_copy_to).cast("int")))
        pages = pages.select("time_page", both.alias("sub_sys"), "load_day")
    return StagingTables(
        ANALOG, keys,
        {EVENT: (good, keys), STATE: (event_to_state(good, step), keys), PAGES: (pages, page_keys)},
        {EVENT: bad},
    )


def analog_snapshot_tables(readings: DataFrame, pages: DataFrame, sub_sys: int = 80,
                           days: Iterable[date] | None = None) -> StagingTables:
    """State-only staging: every reading is a snapshot (``time_page = time``); events stay empty.

    ``pages`` supplies the page index (load_day, time_page) to copy for each
    staged day, labelled with ``sub_sys``. ``days`` as in ``analog_event_tables``.
    """
    rows = readings.where(F.col("sub_sys") == sub_sys).select(*ANALOG_EVENT_COLUMNS)
    keys = _keys(rows, [sub_sys], days)
    good, bad = split_by_code(rows)
    days = sorted({d for _, d in keys})
    copied = (
        pages.where(F.col("load_day").isin(days))
        .select("time_page", F.lit(sub_sys).cast("int").alias("sub_sys"), "load_day")
        .distinct()
    )
    return StagingTables(
        ANALOG, keys,
        {
            STATE: (good.select(F.col("time").alias("time_page"), *ANALOG_EVENT_COLUMNS), keys),
            EVENT: (good.limit(0), keys),
            PAGES: (copied, keys),
        },
        {STATE: bad},
    )


def discrete_tables(readings: DataFrame, sub_systems=(16, 85), days: Iterable[date] | None = None) -> StagingTables:
    """State-first staging on hourly pages, narrowed to the archive's types.

    Rows that overflow their type or carry a too-long code are quarantined;
    events are the state rows without ``time_page``; the page index is the 24
    hour starts of each staged day, written even when the day kept no rows.
    ``days`` as in ``analog_event_tables``.
    """
    rows = readings.where(F.col("sub_sys").isin(list(sub_systems))).select(*DISCRETE_EVENT_COLUMNS)
    keys = _keys(rows, sub_systems, days)
    good, bad = split_discrete(with_hour_page(rows))
    key_df = readings.sparkSession.createDataFrame(sorted(keys), "sub_sys int, load_day date")
    return StagingTables(
        DISCRETE, keys,
        {STATE: (good, keys), EVENT: (state_to_event(good), keys), PAGES: (hourly_pages(key_df).select(*PAGE_COLUMNS), keys)},
        {STATE: bad},
    )


def write_staging(root: str, *parts: StagingTables) -> set[tuple[int, date]]:
    """Write every kind of the given staging tables once, replacing their keys; returns all keys."""
    family = parts[0].family
    if any(p.family != family for p in parts):
        raise ValueError("write_staging takes tables of one family")
    kinds: dict[str, tuple[DataFrame, set]] = {}
    for p in parts:
        for kind, (rows, keys) in p.tables.items():
            if kind in kinds:
                kinds[kind] = (kinds[kind][0].unionByName(rows), kinds[kind][1] | keys)
            else:
                kinds[kind] = (rows, set(keys))
    set_aside: dict[str, tuple[DataFrame, set]] = {}
    for p in parts:
        for kind, rows in p.quarantine.items():
            if kind in set_aside:
                set_aside[kind] = (set_aside[kind][0].unionByName(rows), set_aside[kind][1] | p.keys)
            else:
                set_aside[kind] = (rows, set(p.keys))
    writes = [partial(write_stage, rows, root, family, kind, keys) for kind, (rows, keys) in kinds.items()]
    writes += [partial(write_quarantine, rows, root, family, kind, keys) for kind, (rows, keys) in set_aside.items()]
    # The first write reads the input for all of them.
    writes[0]()
    run_together(*writes[1:])
    return set().union(*[p.keys for p in parts])


def stage_analog_events(readings: DataFrame, root: str, sub_sys: int = 10, page_copy_to: int | None = 80,
                        step: int = ANALOG_PAGE_STEP) -> dict:
    """Stage ``sub_sys`` event-first for every load day in ``readings``."""
    with read_once(readings.where(F.col("sub_sys") == sub_sys)) as rows:
        return {"keys": write_staging(root, analog_event_tables(rows, sub_sys, page_copy_to, step))}


def stage_analog_snapshots(readings: DataFrame, pages: DataFrame, root: str, sub_sys: int = 80) -> dict:
    """Stage ``sub_sys`` as snapshots, with an empty typed event table per day and copied pages."""
    with read_once(readings.where(F.col("sub_sys") == sub_sys)) as rows:
        return {"keys": write_staging(root, analog_snapshot_tables(rows, pages, sub_sys))}


def stage_discrete(readings: DataFrame, root: str, sub_systems=(16, 85)) -> dict:
    """Stage the discrete subsystems on hourly pages, narrowed."""
    with read_once(readings.where(F.col("sub_sys").isin(list(sub_systems)))) as rows:
        return {"keys": write_staging(root, discrete_tables(rows, sub_systems))}
