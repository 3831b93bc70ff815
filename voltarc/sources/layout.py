"""Folder layout of staging and archive tables.

Staging: ``<root>/staging/<family>/<kind>/sub_sys=S/load_day=D`` with kind
``event``, ``state`` or ``pages``; rows set aside go to
``<root>/quarantine/<family>/<kind>/...``.

Archive: ``<root>/<family>/sub_sys=S/year=Y/month=M/load_day=D``. The leaf is
the load day, not the reading's day, so a late row lands in its reading month
but belongs to its own load: replacing one load never touches another.
Set-aside rows (out of range or unstorable, with a reason) and run records
live beside it under ``_set_aside`` and ``_progress`` (names Spark's readers
skip).
"""

from __future__ import annotations

from datetime import date

EVENT, STATE, PAGES = "event", "state", "pages"
ARCHIVE_PARTITIONS = ["sub_sys", "year", "month", "load_day"]
STAGE_PARTITIONS = ["sub_sys", "load_day"]


def staging_kind(root: str, family: str, kind: str) -> str:
    return f"{root.rstrip('/')}/staging/{family}/{kind}"


def quarantine_kind(root: str, family: str, kind: str) -> str:
    return f"{root.rstrip('/')}/quarantine/{family}/{kind}"


def staged_leaf(root: str, family: str, kind: str, sub_sys: int, day: date) -> str:
    return f"{staging_kind(root, family, kind)}/sub_sys={sub_sys}/load_day={day.isoformat()}"


def archive_table(root: str, family: str) -> str:
    return f"{root.rstrip('/')}/{family}"


def archive_side(root: str, family: str, name: str) -> str:
    return f"{root.rstrip('/')}/_{name}/{family}"
