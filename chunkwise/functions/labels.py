"""Chunk and key labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chunk_label(prefix: str, chunk_id: Column) -> Column:
    """``<prefix>_<chunk_id>``, the number in decimal without padding."""
    return F.concat(F.lit(f"{prefix}_"), chunk_id.cast("string"))


def composite_key(*parts: Column, sep: str = "#") -> Column:
    """Parts as text joined by ``sep``; null if any part is null."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(part.cast("string"))
    return F.concat(*pieces)
