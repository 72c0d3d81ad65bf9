"""How often paths come back to each campaign, for more campaigns than one matrix can hold.

The expected visits of each campaign from each are the sum of all powers of the steps. Only the diagonal is wanted, so
each task follows a few campaigns forwards and backwards through the steps until what is left is too small to matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

TOLERANCE = 1e-7  # bound on all terms that are left out
TASK, BLOCK = 1024, 256  # campaigns per task, and followed at once
BUSY = 32  # a campaign with steps to or from more than one in 32 others is kept as a full row and column
SINGLE_TERMS = 8  # terms summed in single precision, whose rounding adds up if more are needed


class Steps(NamedTuple):
    """Steps between campaigns 0 to ``size`` - 1, the busiest first: their number over the root of the touches of both ends."""
    source: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    size: int

    def reversed(self) -> Steps:
        return Steps(self.target, self.source, self.weight, self.size)

    def onto(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.source, self.weight * values[self.target], self.size)


class Mixing(NamedTuple):
    """The share of all steps that forgets where a path began: ``rate`` times ``ahead`` by ``back``, summed in closed form."""
    rate: float
    ahead: np.ndarray
    back: np.ndarray

    def reversed(self) -> Mixing:
        return Mixing(self.rate, self.back, self.ahead)


def mixing(steps: Steps, rounds: int = 200) -> Mixing:
    """The leading eigenvalue of the steps with its vectors; none (rate 0) if they do not settle."""
    ahead = back = np.full(steps.size, steps.size ** -0.5)
    turned = steps.reversed()
    for _ in range(rounds):
        onward, before = steps.onto(ahead), turned.onto(back)
        rate, other = np.linalg.norm(onward), np.linalg.norm(before)
        if not rate or not other:
            break
        moved = max(abs(onward / rate - ahead).max(), abs(before / other - back).max())
        ahead, back = onward / rate, before / other
        if moved < 1e-14 and ahead @ back > 0.1:
            return Mixing(float(rate), ahead, back / (ahead @ back))
    return Mixing(0.0, np.zeros(steps.size), np.zeros(steps.size))


def followed(steps: Steps, mixed: Mixing, values: np.ndarray) -> np.ndarray:
    """``values`` summed over all further steps, none included."""
    share = mixed.back @ values
    total, left = mixed.ahead * (share / (1 - mixed.rate)), values - mixed.ahead * share
    while np.linalg.norm(left) > 1e-15 * np.linalg.norm(values):
        total = total + left
        left = steps.onto(left)
        left -= mixed.ahead * (mixed.back @ left)
    return total


class _Side:
    """Steps in one direction, ready to be applied to many columns: busy campaigns in full, the others by their steps."""

    def __init__(self, steps: Steps, mixed: Mixing, full: tuple[np.ndarray, np.ndarray], kind: type):
        self.steps, self.ahead, self.back = steps, (mixed.rate * mixed.ahead).astype(kind), mixed.back.astype(kind)
        self.rows, self.columns = full
        busy = len(self.rows)
        rest = np.flatnonzero((steps.source >= busy) & (steps.target >= busy))
        rest = rest[np.argsort(steps.source[rest], kind="stable")]
        self.target, self.weight = steps.target[rest], steps.weight[rest].astype(kind)
        self.ends = np.searchsorted(steps.source[rest], np.arange(steps.size + 1))

    def first(self, campaigns: range) -> np.ndarray:
        """One step into each of ``campaigns``."""
        found = np.outer(-self.ahead, self.back[campaigns.start:campaigns.stop])
        into = np.flatnonzero((self.steps.target >= campaigns.start) & (self.steps.target < campaigns.stop))
        found[self.steps.source[into], self.steps.target[into] - campaigns.start] += self.steps.weight[into].astype(found.dtype)
        return found

    def onto(self, values: np.ndarray) -> np.ndarray:
        """One more step before ``values``."""
        busy = len(self.rows)
        mixed = self.back @ values
        found = self.columns @ values[:busy]
        found[:busy] = self.rows @ values - np.outer(self.ahead[:busy], mixed)
        ends = self.ends.tolist()
        for row in range(busy, len(found)):
            part = slice(ends[row], ends[row + 1])
            found[row] += self.weight[part] @ values[self.target[part]] - self.ahead[row] * mixed
        return found


def _both_sides(steps: Steps, mixed: Mixing, busy: int, kind: type) -> list[_Side]:
    """Forwards and backwards; both use the same full rows and columns of the first ``busy`` campaigns."""
    rows, columns = np.zeros((busy, steps.size), kind), np.zeros((steps.size, busy), kind)
    for full, near in ((rows, steps.source < busy), (columns, steps.target < busy)):
        full[steps.source[near], steps.target[near]] = steps.weight[near]
    return [_Side(steps, mixed, (rows, columns), kind), _Side(steps.reversed(), mixed.reversed(), (columns.T, rows.T), kind)]


def _lengths(columns: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->j", columns, columns))


def _visits(sides: list[_Side], mixed: Mixing, campaigns: range, most: float) -> np.ndarray | None:
    """Expected visits of each of ``campaigns`` by paths that are there; None if it takes more than ``most`` terms."""
    own = slice(campaigns.start, campaigns.stop)
    reach = [side.first(campaigns) for side in sides]  # forwards and backwards
    visits = 1 + mixed.rate / (1 - mixed.rate) * mixed.ahead[own] * mixed.back[own] + np.diag(reach[0][own])
    sizes, terms, before = [_lengths(r) for r in reach], 2, 0.0
    while terms <= most:
        visits += np.einsum("ij,ij->j", *reach)
        term = (sizes[0] * sizes[1]).max()  # no campaign's term is greater
        if term == 0 or term < before and term * term / (before - term) < TOLERANCE:  # the sum of all further terms
            return visits
        way, before = terms % 2, term
        reach[way] = sides[way].onto(reach[way])
        sizes[way] = _lengths(reach[way])
        terms += 1
    return None


def spread_visits(spark: SparkSession, steps: Steps, mixed: Mixing) -> np.ndarray:
    """Per campaign: expected visits of it by paths that are there, this one included."""
    different = np.maximum(np.bincount(steps.source, minlength=steps.size), np.bincount(steps.target, minlength=steps.size))
    busy = int(np.argmin(np.append(different * BUSY > steps.size, False)))
    shared = spark.sparkContext.broadcast((tuple(steps), tuple(mixed)))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, mixed = Steps(*shared.value[0]), Mixing(*shared.value[1])
        sides = {}
        for batch in batches:
            first, last = batch.column(0)[0].as_py(), batch.column(0)[-1].as_py()
            for at in range(first, last + 1, BLOCK):
                block, found = range(at, min(at + BLOCK, last + 1)), None
                for kind, most in ((np.float32, SINGLE_TERMS), (np.float64, np.inf)):
                    if found is None:
                        if kind not in sides:
                            sides = {kind: _both_sides(steps, mixed, busy, kind)}
                        found = _visits(sides[kind], mixed, block, most)
                yield pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), pa.array(found)], ["campaign", "visits"])

    tasks = spark.range(0, steps.size, 1, -(-steps.size // TASK))
    found = tasks.mapInArrow(visits, "campaign long, visits double").toArrow()
    result = np.empty(steps.size)
    result[found["campaign"].to_numpy()] = found["visits"].to_numpy()
    return result
