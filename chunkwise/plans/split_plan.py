"""Split plans: how many rows each of ``k`` chunks gets, and where it starts.

For ``N`` rows and integer weights ``w[1..k]``:

- ``size[i] = w[i] / sum(w) * N`` for ``i < k``, computed in double precision
  (divide first) and rounded half to even;
- ``lo[1] = 0`` and ``lo[i+1] = min(N, lo[i] + size[i])``, so boundaries never
  pass ``N`` even when rounding up overshoots;
- ``hi[i] = lo[i+1]`` and ``hi[k] = N``: the last chunk takes the remainder;
- a row at 0-based position ``p`` belongs to the largest ``i`` with
  ``lo[i] <= p``.

A plan has ``k`` rows, so it is built on the driver; the rows it describes are
never touched here.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Chunks and seed of a split whose weights are drawn.
DEFAULT_CHUNKS = 5
DEFAULT_SEED = 42
PLAN_SCHEMA = "chunk_id int, weight int, size bigint, lo bigint, hi bigint"


def check_weights(weights: Sequence[int]) -> list[int]:
    """Validate a weight list: at least one weight, each an integer >= 1."""
    ws = list(weights)
    if len(ws) < 1:
        raise ValueError("a split needs at least one chunk (k >= 1)")
    for w in ws:
        if isinstance(w, bool) or int(w) != w or w < 1:
            raise ValueError(f"chunk weights must be integers >= 1, got {w!r}")
    return [int(w) for w in ws]


def chunk_bounds(n_rows: int, weights: Sequence[int]) -> list[tuple[int, int, int, int, int]]:
    """The plan as ``(chunk_id, weight, size, lo, hi)`` tuples."""
    ws = check_weights(weights)
    if n_rows < 0:
        raise ValueError("row count must be >= 0")
    total = sum(ws)
    los = [0]
    for w in ws[:-1]:
        los.append(min(n_rows, los[-1] + round(w / total * n_rows)))
    his = los[1:] + [n_rows]
    return [(i + 1, w, hi - lo, lo, hi) for i, (w, lo, hi) in enumerate(zip(ws, los, his))]


def plan_split(spark: SparkSession, n_rows: int, weights: Sequence[int]) -> DataFrame:
    """The plan as a DataFrame with columns chunk_id, weight, size, lo, hi."""
    return spark.createDataFrame(chunk_bounds(n_rows, weights), PLAN_SCHEMA)


def seeded_weights(seed: int, k: int) -> list[int]:
    """``k`` weights in 1..100 drawn repeatably from ``seed``.

    Weight ``i`` is the first 12 hex digits of ``md5('<seed>:weight:<i>')`` read
    as an integer, modulo 100, plus 1: the same on any engine or layout.
    """
    if k < 1:
        raise ValueError("a split needs at least one chunk (k >= 1)")
    return [
        int(hashlib.md5(f"{seed}:weight:{i}".encode()).hexdigest()[:12], 16) % 100 + 1
        for i in range(1, k + 1)
    ]


def chunk_of(pos: Column, lows: Sequence[int | Column]) -> Column:
    """``chunk_id`` of a position: the last chunk whose start it reached.

    ``lows`` are ``lo[1..k]`` (non-decreasing), as literals or per-row columns.
    The conditions form a balanced tree, so a row costs about log2(k) of them.
    """
    starts = [lo if isinstance(lo, Column) else F.lit(int(lo)) for lo in lows]

    def within(first: int, last: int) -> Column:
        if first == last:
            return F.lit(first + 1)
        middle = (first + last + 1) // 2
        return F.when(pos >= starts[middle], within(middle, last)).otherwise(within(first, middle - 1))

    return within(0, len(starts) - 1).cast("int")


def chunk_lows(n_rows: Column, weights: Sequence[int]) -> list[Column]:
    """``lo[1..k]`` as expressions of a per-row row count (for per-group splits)."""
    ws = check_weights(weights)
    total = sum(ws)
    n = n_rows.cast("long")
    lows: list[Column] = [F.lit(0).cast("long")]
    for w in ws[:-1]:
        size = F.rint(F.lit(w / total) * n.cast("double")).cast("long")
        lows.append(F.least(n, lows[-1] + size))
    return lows
