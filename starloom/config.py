"""Column roles, class list and tunable constants.

Every operator takes a :class:`SeriesColumns` so it can run on any event table
that has an id, a time, a band, a value, its error and a flag.  The defaults
name the light-curve columns.
"""

from __future__ import annotations

from dataclasses import dataclass

# The fourteen known class codes, ascending, and their weights in the
# weighted log loss (codes 15 and 64 weigh 2, every other code weighs 1).
CLASS_CODES: tuple[int, ...] = (6, 15, 16, 42, 52, 53, 62, 64, 65, 67, 88, 90, 92, 95)
CLASS_WEIGHTS: dict[int, float] = {
    6: 1.0, 15: 2.0, 16: 1.0, 42: 1.0, 52: 1.0, 53: 1.0, 62: 1.0,
    64: 2.0, 65: 1.0, 67: 1.0, 88: 1.0, 90: 1.0, 92: 1.0, 95: 1.0,
}

# Code of the "none of the known classes" column and the prior it is scaled to.
UNKNOWN_CLASS_CODE = 99
UNKNOWN_CLASS_PRIOR = 0.14

# Probabilities are clipped to [EPS, 1 - EPS] before taking logs.
LOG_LOSS_EPS = 1e-15

# Bin width used when a band's cadence cannot be measured or is zero.
FALLBACK_STEP = 5.0

# Bands of the instrument: 0..5 (u, g, r, i, z, y).
BANDS: tuple[int, ...] = (0, 1, 2, 3, 4, 5)

# Groups larger than this many rows are "hot": ordered features and exact
# medians for them run on a range-partitioned layout instead of putting the
# whole group into one task.  Override with the session setting below.
HOT_GROUP_ROWS = 1_000_000
HOT_GROUP_ROWS_CONF = "starloom.skew.maxGroupRows"


@dataclass(frozen=True)
class SeriesColumns:
    """Names of the roles an observation table plays."""

    id: str = "object_id"
    time: str = "mjd"
    band: str = "passband"
    value: str = "flux"
    error: str = "flux_err"
    flag: str = "detected"

    @property
    def measures(self) -> list[str]:
        return [self.time, self.band, self.value, self.error, self.flag]

    @property
    def all(self) -> list[str]:
        return [self.id, *self.measures]


DEFAULT_COLUMNS = SeriesColumns()


def class_columns(codes: tuple[int, ...] = CLASS_CODES) -> list[str]:
    """Output column names of the class probabilities, in code order."""
    return [f"class_{c}" for c in codes]
