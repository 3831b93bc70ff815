"""Subsystem profiles and the fixed parameters of the archive.

Four subsystems feed the archive. Each is one row of configuration here, not
a pipeline of its own: its family (analog or discrete), the code pattern that
selects its signals, the time grid of its readings and the constant payload
columns a stand-in reading carries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

ANALOG = "analog"
DISCRETE = "discrete"


@dataclass(frozen=True)
class Profile:
    sub_sys: int
    family: str
    pattern: str
    step_seconds: int
    constants: dict = field(default_factory=dict)

    @property
    def points_per_day(self) -> int:
        return 86400 // self.step_seconds


# Subsystem constants: code pattern (SQL LIKE), grid step in seconds and the
# payload columns of a reading (mcs / Mcs, flags, and discrete data).
PROFILES: dict[int, Profile] = {
    10: Profile(10, ANALOG, "%EN6%", 5, {"mcs": 476000, "bzone": 0, "isevnt": 1, "bstate": 1, "bsrc": 0}),
    80: Profile(80, ANALOG, "%%", 150, {"mcs": 325000, "bzone": 0, "isevnt": 1, "bstate": 2, "bsrc": 0}),
    16: Profile(16, DISCRETE, "%EN6%", 3600, {"Mcs": 476000, "data": 2, "Pr": 2, "bstate": 1, "bsrc": 0}),
    85: Profile(85, DISCRETE, "%%", 3600, {"Mcs": 0, "data": 1, "Pr": 0, "bstate": 1, "bsrc": 2}),
}
ANALOG_SUBSYSTEMS = (10, 80)
DISCRETE_SUBSYSTEMS = (16, 85)
FAMILY_SUBSYSTEMS = {ANALOG: ANALOG_SUBSYSTEMS, DISCRETE: DISCRETE_SUBSYSTEMS}

# Page step of analog state rows: state keeps readings on this boundary.
ANALOG_PAGE_STEP = 5
# Discrete pages are whole hours.
DISCRETE_PAGE_STEP = 3600
# Subsystem 80 takes its page index from subsystem 10 of the same load day.
PAGE_INDEX_SOURCE = {80: 10}

# Width of the fixed-width signal code (CHAR(25) in the archive).
CODE_WIDTH = 25

# Band used for units missing from the unit-band table.
DEFAULT_BAND = (10.0, 20.0)

# Half-open range of the archive's monthly partitions: start inclusive, end exclusive.
ARCHIVE_START = datetime(2025, 10, 1, 0, 0, 0)
ARCHIVE_END = datetime(2025, 12, 31, 23, 59, 59)

# First day of scheduled runs; stand-in days and grids default to it.
FIRST_RUN_DAY = date(2025, 10, 26)

# Seed of the stand-in value generators when none is given.
DEFAULT_SEED = 2025

# Zstandard level of archive files.
ARCHIVE_ZSTD_LEVEL = 5


def profiles_of(family: str) -> list[Profile]:
    return [p for p in PROFILES.values() if p.family == family]
