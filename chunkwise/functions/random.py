"""Seeded random draws as native column expressions.

``rand(seed)`` depends on how rows fall into partitions, so it cannot give the
same table twice on a different layout. Here every draw is a pure function of
``(seed, salt, id)``: the first 12 hex digits of ``md5('<seed>:<salt>:<id>')``
read as a 48-bit integer. The same draw is reproducible in any SQL engine with
``md5`` and hex parsing, and it stays inside whole-stage code generation (no
Python worker).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def seeded_hash48(seed: int, salt: str, id_col: Column) -> Column:
    """A 48-bit integer drawn from ``(seed, salt, id)``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")


def random_choice(choices: Sequence[str], seed: int, id_col: Column, salt: str = "name") -> Column:
    """One of ``choices``, each with probability ``1/len(choices)``."""
    if not choices:
        raise ValueError("random_choice needs at least one choice")
    pick = (seeded_hash48(seed, salt, id_col) % len(choices) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(c) for c in choices]), pick)


def random_int(lo: int, hi: int, seed: int, id_col: Column, salt: str = "age") -> Column:
    """A uniform integer in ``lo..hi``, both ends included."""
    if hi < lo:
        raise ValueError("random_int needs lo <= hi")
    return (F.lit(lo) + seeded_hash48(seed, salt, id_col) % (hi - lo + 1)).cast("int")


def random_cents(lo_cents: int, hi_cents: int, seed: int, id_col: Column, salt: str = "salary") -> Column:
    """A uniform whole number of cents in ``lo_cents..hi_cents``, both ends included."""
    if hi_cents < lo_cents:
        raise ValueError("random_cents needs lo <= hi")
    return (F.lit(lo_cents) + seeded_hash48(seed, salt, id_col) % (hi_cents - lo_cents + 1)).cast("long")


def udf_column(fn: Callable[[], object], return_type: T.DataType) -> Column:
    """A column filled by calling ``fn()`` once per row (a Python UDF).

    Marked nondeterministic so Spark neither folds it to a constant nor
    reuses one result for several rows. This is the slow path; built-in draws
    above should be preferred.
    """
    return F.udf(fn, return_type).asNondeterministic()()
