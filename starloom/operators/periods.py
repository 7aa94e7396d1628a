"""Most likely periods of irregular, multi-band series.

Each trial frequency gets the share of an object's variation that one sinusoid
explains, fitted by least squares to the values minus their band's mean.  The fit
needs a few sums per frequency.  They add up over pieces of an object, so hot
objects are summed piece by piece, and others in one go.

Trial frequencies are the multiples of one step, so the sinusoids of all of them
are products of two short lists: the sums become matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_COLUMNS, SeriesColumns
from .skew import HotKeys, exact_mean, salted_join

BLOCK = 90            # frequencies in one column of the product
ROWS_AT_ONCE = 4096   # bounds the memory of the products
HELD_OBJECTS = 64     # objects whose sums a task holds at once
TIES = 1e-9           # powers this close count as equal; the lowest frequency wins


@dataclass(frozen=True)
class FrequencyGrid:
    """Frequencies k * step for k from ``first`` to ``last``."""

    step: float = 1 / 2000
    first: int = 20
    last: int = 8000

    @property
    def frequencies(self) -> np.ndarray:
        return np.arange(self.first, self.last + 1) * self.step


def sinusoid_sums(time: np.ndarray, value: np.ndarray, grid: FrequencyGrid) -> tuple[np.ndarray, np.ndarray]:
    """Per frequency: the sum of value * e^(i * angle), and of e^(2i * angle)."""
    rows = grid.last // BLOCK + 1
    once, twice = np.zeros((rows, BLOCK), complex), np.zeros((rows, BLOCK), complex)
    for at in range(0, len(time), ROWS_AT_ONCE):
        angle = 2 * np.pi * grid.step * time[at:at + ROWS_AT_ONCE]
        coarse = np.exp(1j * np.outer(np.arange(rows) * BLOCK, angle))
        fine = np.exp(1j * np.outer(angle, np.arange(BLOCK)))
        once += (coarse * value[at:at + ROWS_AT_ONCE]) @ fine
        twice += np.square(coarse) @ np.square(fine)
    return once.ravel()[grid.first:grid.last + 1], twice.ravel()[grid.first:grid.last + 1]


def sinusoid_power(once: np.ndarray, twice: np.ndarray, count: int, squares: float) -> np.ndarray:
    """Share of the squares that the best sinusoid of each frequency explains.

    Where all times fall on one line through the circle, sine and cosine are the
    same series up to a factor, and one of them is fitted.
    """
    spread = count ** 2 - np.abs(twice) ** 2
    size = np.abs(once) ** 2
    flat = spread <= 1e-9 * count ** 2
    both = 2 * (count * size - (np.conj(twice) * once ** 2).real) / np.where(flat, 1, spread)
    return np.clip(np.where(flat, size / count, both) / squares, 0, 1)


def strongest(power: np.ndarray, grid: FrequencyGrid) -> tuple[float, float]:
    """Period and power of the lowest frequency with the highest power."""
    k = int(np.argmax(power >= power.max() * (1 - TIES)))
    return float(1 / grid.frequencies[k]), float(power[k])


def _centred(band: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Values minus the mean of their band; exactly 0 in a constant band."""
    out = np.zeros(len(value))
    for b in np.unique(band):
        own = value[band == b]
        if own.min() < own.max():
            out[band == b] = own - own.mean()
    return out


def most_likely_periods(obs: DataFrame, hot: HotKeys, grid: FrequencyGrid = FrequencyGrid(), least_times: int = 10,
                        cols: SeriesColumns = DEFAULT_COLUMNS) -> DataFrame:
    """(id, observations, period, power) of every object with a value.

    Rows without a value are ignored.  Period and power are NULL where an object has
    fewer than ``least_times`` distinct times or is constant within every band.
    """
    rows = obs.select(cols.id, cols.time, cols.band, cols.value).where(F.col(cols.value).isNotNull())
    schema = f"{cols.id} long, observations long, period double, power double"

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        time, y = group[cols.time].to_numpy(), _centred(group[cols.band].to_numpy(), group[cols.value].to_numpy())
        period, power = None, None
        if len(np.unique(time)) >= least_times and y.any():
            sums = sinusoid_sums(time - time.min(), y, grid)
            period, power = strongest(sinusoid_power(*sums, len(y), np.square(y).sum()), grid)
        return pd.DataFrame({cols.id: [key[0]], "observations": [len(y)], "period": [period], "power": [power]})

    normal, hot_rows = hot.split(rows)
    found = None if normal is None else normal.groupBy(cols.id).applyInPandas(search, schema)
    if hot_rows is None:
        return found
    in_pieces = _periods_in_pieces(hot_rows, grid, least_times, cols)
    return in_pieces if found is None else found.unionByName(in_pieces)


def _periods_in_pieces(rows: DataFrame, grid: FrequencyGrid, least_times: int, cols: SeriesColumns) -> DataFrame:
    """The same for large objects: each task sums the rows it has, and the sums are added up per frequency."""
    means = rows.groupBy(cols.id, cols.band).agg(exact_mean(cols.value).alias("_mean"))
    objects = rows.groupBy(cols.id).agg(F.count("*").alias("observations"), F.min(cols.time).alias("_start"),
                                        F.count_distinct(cols.time).alias("_times"))
    centred = salted_join(salted_join(rows, means, [cols.id, cols.band]), objects, [cols.id]).select(
        cols.id, (F.col(cols.time) - F.col("_start")).alias("time"), (F.col(cols.value) - F.col("_mean")).alias("y"))
    parts = f"{cols.id} long, k int, re double, im double, re2 double, im2 double, squares double"

    def listed(held: dict) -> pd.DataFrame:
        k = np.arange(grid.first, grid.last + 1, dtype=np.int32)
        return pd.concat([pd.DataFrame({cols.id: key, "k": k, "re": once.real, "im": once.imag, "re2": twice.real,
                                        "im2": twice.imag, "squares": squares}) for key, (once, twice, squares) in held.items()])

    def add(batches):
        held = {}
        for batch in batches:
            for key, own in batch.groupby(cols.id):
                y = own["y"].to_numpy()
                new = (*sinusoid_sums(own["time"].to_numpy(), y, grid), np.square(y).sum())
                held[key] = tuple(map(np.add, held[key], new)) if key in held else new
                if len(held) == HELD_OBJECTS:
                    yield listed(held)
                    held = {}
        if held:
            yield listed(held)

    sums = centred.mapInPandas(add, parts).groupBy(cols.id, "k").agg(
        *[F.sum(c).alias(c) for c in ("re", "im", "re2", "im2", "squares")])

    def finish(key: tuple, group: pd.DataFrame) -> pd.DataFrame:  # one row for each frequency
        group = group.sort_values("k")
        once, twice = (group[a].to_numpy() + 1j * group[b].to_numpy() for a, b in (("re", "im"), ("re2", "im2")))
        count, times = int(group["observations"].iloc[0]), int(group["_times"].iloc[0])
        squares, period, power = float(group["squares"].iloc[0]), None, None
        if times >= least_times and squares > 0:
            period, power = strongest(sinusoid_power(once, twice, count, squares), grid)
        return pd.DataFrame({cols.id: [key[0]], "observations": [count], "period": [period], "power": [power]})

    return sums.join(objects, cols.id).groupBy(cols.id).applyInPandas(
        finish, f"{cols.id} long, observations long, period double, power double")
