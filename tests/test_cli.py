"""The command line runs a backfill over Parquet inputs and reports it."""

from __future__ import annotations

import os

from voltarc.__main__ import main
from voltarc.plans.archive import read_archive


def test_backfill_command(spark, small_folder, work_root, capsys):
    archive_root = f"{work_root}/archive"
    main(["backfill", "--event", os.path.join(small_folder, "analog_event.parquet"),
          "--state", os.path.join(small_folder, "analog_state.parquet"), "--family", "analog",
          "--archive", archive_root, "--first", "2025-10-26", "--last", "2025-10-28", "--run-name", "cli"])
    assert "archived_rows" in capsys.readouterr().out
    days = {r.load_day.isoformat() for r in read_archive(spark, archive_root, "analog").select("load_day").distinct().collect()}
    assert days <= {"2025-10-26", "2025-10-27", "2025-10-28"} and days
