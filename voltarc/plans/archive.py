"""Archive loads: merge staged event and state rows per load day into the archive.

Per (sub_sys, load_day) the archived rows are the distinct union of event
rows and state rows without ``time_page``, with fixed-width codes (and, for
the discrete family, narrowed numbers), the archive timestamp ``time_normal``
and only rows inside the archive's range. Input rows that cannot be stored
(reason ``quarantined``) and merged rows outside the range (reason
``out_of_range``) go to one ``_set_aside`` table, replaced per load like the
archive itself, so a rerun of a day replaces that day everywhere and touches
nothing else.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import code_fits, padded_code
from ..functions.narrowing import DISCRETE_TARGETS, fits
from ..functions.time import ntz_literal, to_time_normal
from ..operators.archive import in_archive_range, time_in_archive_range, with_partition_keys, with_time_normal
from ..operators.merge import beside_equals, merge_event_state
from ..operators.staging import split_by_code, split_discrete
from ..profiles import ANALOG, ARCHIVE_END, ARCHIVE_START, DISCRETE, FAMILY_SUBSYSTEMS
from ..schemas import (
    ANALOG_ARCHIVE,
    ANALOG_EVENT,
    ANALOG_READING_COLUMNS,
    ANALOG_STATE,
    DISCRETE_ARCHIVE,
    DISCRETE_EVENT,
    DISCRETE_READING_COLUMNS,
    DISCRETE_STATE,
)
from ..session import read_once, run_together
from ..sources.layout import ARCHIVE_PARTITIONS, EVENT, STAGE_PARTITIONS, STATE, archive_side, archive_table
from ..sources.rewrite import finish_rewrites
from ..sources.staged import run_keys_of, staged_scan
from ..sources.store import archive_read_schema, read_partitioned, write_partitioned

OUT_OF_RANGE = "out_of_range"
QUARANTINED = "quarantined"
READING_COLUMNS = {ANALOG: ANALOG_READING_COLUMNS, DISCRETE: DISCRETE_READING_COLUMNS}
ARCHIVE_SCHEMAS = {ANALOG: ANALOG_ARCHIVE, DISCRETE: DISCRETE_ARCHIVE}
STAGED_SCHEMAS = {ANALOG: (ANALOG_EVENT, ANALOG_STATE), DISCRETE: (DISCRETE_EVENT, DISCRETE_STATE)}


@dataclass
class ArchiveRange:
    """The archive's admitted range ``[start, end)`` of ``time_normal``, read in zone ``tz``."""

    start: datetime = ARCHIVE_START
    end: datetime = ARCHIVE_END
    tz: str = "UTC"

    def admits(self):
        """Range test on rows that carry ``time_normal``."""
        if self.tz.upper() == "UTC":
            return time_in_archive_range(self.start, self.end)
        return in_archive_range(self.start, self.end)

    def admits_input(self):
        """The same test on raw input rows; on UTC it runs on ``time`` and reaches the Parquet scan."""
        if self.tz.upper() == "UTC":
            return time_in_archive_range(self.start, self.end)
        tn = to_time_normal("time", self.tz)
        return tn.isNotNull() & (tn >= ntz_literal(self.start)) & (tn < ntz_literal(self.end))


def _storable(df: DataFrame, family: str) -> tuple[DataFrame, DataFrame]:
    return split_discrete(df) if family == DISCRETE else split_by_code(df)


def _storable_condition(df: DataFrame, family: str):
    ok = code_fits("kks_id_signal")
    if family == DISCRETE:
        for c, t in DISCRETE_TARGETS:
            if c in df.columns and c != "time_page":
                ok = ok & fits(c, t, df.schema[c].dataType)
    return ok


def _judged(event: DataFrame, state: DataFrame, family: str, rng: ArchiveRange, aside_only: bool = False) -> DataFrame:
    """Merged rows with the ``reason`` why they stay out of the archive, null for those that it admits.

    Rows that cannot be stored keep their repeats and their values as they came; all others have a padded code.
    """
    cols = READING_COLUMNS[family] + STAGE_PARTITIONS
    both = event.select(F.lit(EVENT).alias("kind"), *cols).unionByName(state.select(F.lit(STATE).alias("kind"), *cols))
    ok, inside = _storable_condition(both, family), rng.admits_input()
    rows = both.where(~ok | ~inside) if aside_only else both
    # Quarantined rows get a row id so the DISTINCT that merges the other rows keeps their repeats.
    judged = rows.select(
        F.when(~ok, F.lit(QUARANTINED)).when(~inside, F.lit(OUT_OF_RANGE)).alias("reason"),
        F.when(~ok, F.col("kind")).alias("kind"),
        *[F.when(ok, padded_code(c)).otherwise(F.col(c)).alias(c) if c == "kks_id_signal" else F.col(c) for c in cols],
        F.when(~ok, F.monotonically_increasing_id()).alias("_row"),
    )
    return beside_equals(judged, judged.columns).distinct().drop("_row")


def archive_rows(event: DataFrame, state: DataFrame, family: str, rng: ArchiveRange = ArchiveRange()) -> dict:
    """The archive load as DataFrames: ``admitted`` rows and ``set_aside`` rows with a reason.

    The range test depends only on ``time``, a column of the distinct key, so
    it is applied before the merge: the admitted rows are one filtered merge.
    Set-aside rows are merged rows outside the range (reason ``out_of_range``,
    code padded) and input rows that cannot be stored (reason ``quarantined``,
    as they came, repeats kept). For both outputs at once use ``merged_once``.
    """
    cols = READING_COLUMNS[family] + STAGE_PARTITIONS
    ev_good, _ = _storable(event.select(*cols), family)
    st_good, _ = _storable(state.select(*cols), family)
    admitted = with_time_normal(
        merge_event_state(ev_good.where(rng.admits_input()), st_good.where(rng.admits_input()), READING_COLUMNS[family]),
        rng.tz,
    ).where(rng.admits())
    return {"admitted": admitted, "set_aside": _judged(event, state, family, rng, aside_only=True)}


@contextmanager
def merged_once(event: DataFrame, state: DataFrame, family: str, rng: ArchiveRange = ArchiveRange()) -> Iterator[dict]:
    """The outputs of ``archive_rows`` and ``all`` rows, for as long as the context lasts, from one read and one merge of the inputs."""
    with read_once(_judged(event, state, family, rng)) as judged:
        admitted = with_time_normal(judged.where("reason is null"), rng.tz)
        fields = ARCHIVE_SCHEMAS[family].fields
        yield {"all": judged, "admitted": admitted.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields]),
               "set_aside": judged.where("reason is not null")}


def finish_stopped_rewrites(spark: SparkSession, archive_root: str, family: str) -> list[str]:
    """Finish rewrites of the archive that were stopped part-way; whoever writes to it calls this first."""
    return finish_rewrites(spark, archive_table(archive_root, family), archive_side(archive_root, family, "rewrites"))


def archive_load(
    event: DataFrame,
    state: DataFrame,
    archive_root: str,
    family: str,
    mode: str = "replace",
    rng: ArchiveRange = ArchiveRange(),
    run_keys: Iterable[tuple[int, date]] | None = None,
    layout: str = "rebalance",
) -> set[tuple[int, date]]:
    """Write one family's load of every (sub_sys, load_day) in the inputs; returns the loaded keys.

    ``mode="replace"`` (default) makes each loaded day hold exactly the new
    rows; ``mode="append"`` adds them to whatever the archive holds.
    ``layout="range"`` gives the files of a large day separate time ranges, at
    the cost of a second pass over the merge (see ``write_partitioned``).
    """
    finish_stopped_rewrites(event.sparkSession, archive_root, family)
    with merged_once(event, state, family, rng) as parts:
        keys = set(run_keys) if run_keys is not None else run_keys_of(parts["all"])
        side_mode = "replace" if mode == "replace" else "append"
        run_together(
            lambda: write_partitioned(with_partition_keys(parts["admitted"]), archive_table(archive_root, family), ARCHIVE_PARTITIONS, mode,
                                      replaced_keys=keys, layout=layout),
            lambda: write_partitioned(parts["set_aside"], archive_side(archive_root, family, "set_aside"), STAGE_PARTITIONS, side_mode,
                                      replaced_keys=keys))
    return keys


def read_archive(spark: SparkSession, archive_root: str, family: str) -> DataFrame:
    """The archive's rows under its declared schema (partition columns ``year``/``month`` dropped)."""
    schema = ARCHIVE_SCHEMAS[family]
    return read_partitioned(spark, archive_table(archive_root, family), archive_read_schema(schema)).select(
        *[f.name for f in schema.fields]
    )


def read_archive_with_partitions(spark: SparkSession, archive_root: str, family: str) -> DataFrame:
    """The archive's rows with its ``year`` and ``month`` partition columns, for pruned reads."""
    return read_partitioned(spark, archive_table(archive_root, family), archive_read_schema(ARCHIVE_SCHEMAS[family]))


def archive_staged(
    spark: SparkSession,
    staging_root: str,
    archive_root: str,
    family: str,
    keys: Iterable[tuple[int, date]] | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    mode: str = "replace",
    rng: ArchiveRange = ArchiveRange(),
) -> set[tuple[int, date]]:
    """Archive staged days of one family: the given keys, or every subsystem on every day of a range.

    Each of these must have been staged; a missing one raises. A staged day
    without rows replaces its archived rows like any other.
    """
    ev_schema, st_schema = STAGED_SCHEMAS[family]
    if keys is None:
        if first_day is None or last_day is None:
            raise ValueError("archive_staged needs keys, or a first and a last day")
        keys = {(s, d) for s in FAMILY_SUBSYSTEMS[family] for d in _days(first_day, last_day)}
    keys = set(keys)
    event = staged_scan(spark, staging_root, family, EVENT, ev_schema, keys=keys)
    state = staged_scan(spark, staging_root, family, STATE, st_schema, keys=keys)
    return archive_load(event, state, archive_root, family, mode, rng, run_keys=keys)


def _days(first_day: date, last_day: date) -> list[date]:
    return [first_day + timedelta(days=i) for i in range((last_day - first_day).days + 1)]


def completed_days(spark: SparkSession, archive_root: str, family: str, run_name: str) -> set[date]:
    """Load days a backfill named ``run_name`` has recorded as completed."""
    path = f"{archive_side(archive_root, family, 'progress')}/run={run_name}"
    try:
        df = spark.read.schema("load_day date, finished_at timestamp_ntz, attempt string").parquet(path)
    except AnalysisException:
        return set()
    return {r.load_day for r in df.select("load_day").distinct().collect()}


def record_days(spark: SparkSession, archive_root: str, family: str, run_name: str, days: Iterable[date]) -> None:
    """Append completion records; a day is recorded only after its archive and set-aside rows are written."""
    attempt = uuid.uuid4().hex[:12]
    rows = [(d, datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0), attempt) for d in sorted(days)]
    if not rows:
        return
    df = spark.createDataFrame(rows, "load_day date, finished_at timestamp_ntz, attempt string")
    df.coalesce(1).write.mode("append").parquet(f"{archive_side(archive_root, family, 'progress')}/run={run_name}")


def backfill(
    spark: SparkSession,
    inputs: dict[str, tuple[DataFrame, DataFrame]],
    archive_root: str,
    first_day: date,
    last_day: date,
    run_name: str | None = None,
    days_per_pass: int | None = None,
    rng: ArchiveRange = ArchiveRange(),
) -> dict[str, set[tuple[int, date]]]:
    """Archive every load day in ``[first_day, last_day]`` for each family in ``inputs``.

    ``inputs`` maps a family to its (event, state) DataFrames. Each pass reads
    the range once per family (partition- and filter-pruned) and replaces the
    days it covers. With ``run_name`` the run records completed days, and a
    restart with the same name skips them and redoes any day that was stopped
    part-way, which replacement makes safe: no day ends missing or doubled.
    Days without input are not recorded, so rows that arrive later are loaded.
    """
    def load(family: str) -> set[tuple[int, date]]:
        event, state = inputs[family]
        done = completed_days(spark, archive_root, family, run_name) if run_name else set()
        pending = [d for d in _days(first_day, last_day) if d not in done]
        size = days_per_pass or max(1, len(pending))
        loaded = set()
        for i in range(0, len(pending), size):
            wanted = F.col("load_day").isin(pending[i:i + size]) & F.col("sub_sys").isin(list(FAMILY_SUBSYSTEMS[family]))
            keys = archive_load(event.where(wanted), state.where(wanted), archive_root, family, "replace", rng)
            loaded |= keys
            if run_name:
                record_days(spark, archive_root, family, run_name, {d for _, d in keys})
        return loaded

    return dict(zip(inputs, run_together(*(partial(load, family) for family in inputs))))


def load_report(spark: SparkSession, archive_root: str, family: str, keys: Iterable[tuple[int, date]]) -> DataFrame:
    """Archived, out-of-range and quarantined rows per loaded (sub_sys, load_day), read back from the outputs."""
    keys = sorted(set(keys))
    key_df = spark.createDataFrame(keys, "sub_sys int, load_day date")
    days = sorted({d for _, d in keys})
    subs = sorted({s for s, _ in keys})

    def counted(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("load_day").isin(days) & F.col("sub_sys").isin(subs))
            .groupBy("sub_sys", "load_day")
            .agg(F.count("*").cast("bigint").alias(name))
        )

    def side(name: str, schema: str) -> DataFrame:
        path = archive_side(archive_root, family, name)
        try:
            return spark.read.schema(schema).option("basePath", path).parquet(path)
        except AnalysisException:
            return spark.createDataFrame([], schema)

    try:
        archive_rows_read = read_archive_with_partitions(spark, archive_root, family)
    except AnalysisException:
        archive_rows_read = spark.createDataFrame([], "sub_sys int, load_day date")
    archived = counted(archive_rows_read, "archived_rows")
    aside = side("set_aside", "reason string, sub_sys int, load_day date")
    rejected = counted(aside.where(F.col("reason") == OUT_OF_RANGE), "out_of_range_rows")
    quarantined = counted(aside.where(F.col("reason") == QUARANTINED), "quarantined_rows")
    out = key_df
    for part in (archived, rejected, quarantined):
        out = out.join(part, ["sub_sys", "load_day"], "left")
    return out.select(
        "sub_sys", "load_day",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("archived_rows", "out_of_range_rows", "quarantined_rows")]
    )


def archive_analog(spark: SparkSession, staging_root: str, archive_root: str, days: Iterable[date],
                   sub_systems: Iterable[int] = (10, 80), mode: str = "replace",
                   rng: ArchiveRange = ArchiveRange()) -> set[tuple[int, date]]:
    """Archive the staged analog days (each must exist) of the given subsystems."""
    keys = {(s, d) for s in sub_systems for d in days}
    return archive_staged(spark, staging_root, archive_root, ANALOG, keys=keys, mode=mode, rng=rng)


def archive_discrete(spark: SparkSession, staging_root: str, archive_root: str, days: Iterable[date],
                     sub_systems: Iterable[int] = (16, 85), mode: str = "replace",
                   rng: ArchiveRange = ArchiveRange()) -> set[tuple[int, date]]:
    """Archive the staged discrete days (each must exist) of the given subsystems."""
    keys = {(s, d) for s in sub_systems for d in days}
    return archive_staged(spark, staging_root, archive_root, DISCRETE, keys=keys, mode=mode, rng=rng)
