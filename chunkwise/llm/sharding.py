"""Deal documents into shards of equal bytes without splitting groups of equal texts.

Karmarkar-Karp differencing holds partial partitions: lists of one sum per
shard. It repeatedly takes the two with the largest spread and adds them in
opposite order, so that large sums meet small ones.

One pass places everything, so that small groups can fill up the shards beside
a large one. To keep that pass small whatever the number of groups, most small
ones are bundled first. Bundles differ in size, and some small groups stay
alone, which leaves pieces of every size to even out the rest.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkwise.functions import names
from chunkwise.jobs.common import read_table
from chunkwise.llm.common import free_name, refuse_clashes, stage, text_of

SHARDS = 40
ROW_BYTES = 16  # counted for every document besides its text
# The pass places three times as many pieces at most, give or take the draw.
BUCKET_ITEMS = 5000
BUCKET_ITEMS_PER_SHARD = 8
CELL_ROWS = 2000


def difference(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each piece, by repeatedly combining the two partial partitions of largest spread.

    A partial partition is the sums of its filled bins, largest first, and the
    bins' numbers; empty bins are not stored. Combined in opposite order, only
    bins beyond the number of shards meet, and each such pair becomes a new bin.
    So memory grows with pieces and shards, not with their product.
    """
    sums, bins = [np.array([x]) for x in sizes], [np.array([i]) for i in range(len(sizes))]
    joined: list[tuple[int, int]] = []  # the two bins that make up each new one
    heap = [(-int(x), i) for i, x in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        met = max(0, len(sums[a]) + len(sums[b]) - shards)
        apart, other = len(sums[a]) - met, len(sums[b]) - met
        total = np.concatenate([sums[a], sums[b][:other]])
        places = np.concatenate([bins[a], bins[b][:other]])
        if met:
            total[apart : apart + met] += sums[b][other:][::-1]
            first = len(sizes) + len(joined)
            joined += zip(places[apart : apart + met].tolist(), bins[b][other:][::-1].tolist())
            places[apart : apart + met] = np.arange(first, first + met)
        order = np.argsort(-total, kind="stable")
        sums[b] = bins[b] = None
        sums[a], bins[a] = total[order], places[order]
        least = sums[a][-1] if len(order) == shards else 0
        heapq.heappush(heap, (int(least - sums[a][0]), a))
    shard = np.zeros(len(sizes) + len(joined), int)
    if heap:
        shard[bins[heap[0][1]]] = np.arange(len(bins[heap[0][1]]))
    for i in range(len(joined) - 1, -1, -1):
        shard[list(joined[i])] = shard[len(sizes) + i]
    return shard[: len(sizes)]


def _deal(shards: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("piece", ignore_index=True)
        return pd.DataFrame({"piece": rows["piece"], "shard": difference(rows["bytes"].to_numpy(np.int64), shards)})

    return run


def balanced_shards(groups: DataFrame, shards: int = SHARDS, bucket_items: int | None = None) -> DataFrame:
    """Columns ``item`` and ``shard`` for groups given as ``item`` (string) and ``bytes``.

    Groups above the total divided by ``bucket_items`` are placed on their own,
    and so are about ``bucket_items`` others; the rest go into as many bundles.
    By default that number grows with ``shards``.
    """
    bucket_items = bucket_items or max(BUCKET_ITEMS, BUCKET_ITEMS_PER_SHARD * shards)
    count, total = groups.agg(F.count(F.lit(1)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    draws = [F.pmod(F.xxhash64("item", F.lit(i)), F.lit(1 << 32)) / (1 << 32) for i in range(2)]
    alone = (F.col("bytes") > total / bucket_items) | (draws[0] * count < bucket_items)
    bundle = F.floor(F.sqrt(draws[1]) * bucket_items).cast("string")  # by the root, their sizes rise evenly from 0
    pieces = groups.withColumn("piece", F.when(alone, F.concat(F.lit("="), "item")).otherwise(bundle))
    dealt = stage(pieces.groupBy("piece").agg(F.sum("bytes").alias("bytes")).groupBy().applyInPandas(
        _deal(shards), "piece string, shard int"), "shares")
    return pieces.join(F.broadcast(dealt), "piece").select("item", "shard")


def shard_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS, carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document: id, ``carry``, ``size``, ``shard`` and ``slot`` (its place there, from 0).

    Equal texts share a shard, so a shard can exceed the others only by a group
    that is itself larger than an even share. Null texts count as empty ones.
    Repeated rows each get a slot, ties in id are placed in any order; an empty
    table gives no rows. Raises ValueError if ``id_col`` or ``carry`` is named
    like one of the new columns.
    """
    refuse_clashes([id_col, *carry], ("size", "shard", "slot"))
    text = text_of(text_col)
    item = free_name(docs, "item")
    rows = stage(docs.select(
        *map(names.col, [id_col, *carry]), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.sha2(text, 256).alias(item)), "sizes")
    groups = stage(rows.groupBy(F.col(item).alias("item")).agg(F.sum("size").alias("bytes")), "groups")
    dealt = balanced_shards(groups, shards).toDF(item, "shard")
    cells = max(8, -(-rows.count() // (shards * CELL_ROWS)))
    cell = F.pmod(F.xxhash64(names.col(id_col)), F.lit(cells)).alias("_cell")
    placed = stage(rows.join(dealt, item).select(*map(names.col, [id_col, *carry]), "size", "shard", cell), "placed")
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_cell").count().select(
        "shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    number = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(names.col(id_col)))
    return placed.withColumn("_number", number).join(starts, ["shard", "_cell"]).select(
        *map(names.col, [id_col, *carry]), "size", "shard",
        (F.col("_start") + F.col("_number") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 40, with equal bytes in each."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", F.crc32(text_of("text").cast("binary")).alias("text_crc32"))
    placed = shard_documents(docs, carry=("text_crc32",))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
