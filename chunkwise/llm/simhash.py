"""Near-duplicate texts by SimHash, with covering locality-sensitive hashing.

A text's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles. To find all fingerprints within ``radius`` differing bits, each
bit position gets a non-zero vector of ``radius + 1`` bits, and each non-zero
vector ``v`` of that length gives one table, whose mask keeps the positions
with an odd inner product with ``v``. Any ``radius`` positions leave some
``v`` orthogonal to all their vectors, so two fingerprints within the radius
agree on every kept bit of at least one table: no pair is missed.

Only distinct fingerprints are compared, and a bucket passes on a spanning
forest of its links, never all its pairs. A bucket beyond ``BLOCK`` members is
compared block by block in separate tasks, so its size has no limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.functions import names
from chunkwise.jobs.common import read_table
from chunkwise.llm.common import content_key, free_name, keep_rows, refuse_clashes, stage, text_of, word_blocks
from chunkwise.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
BLOCK = 2048
_SUM_ROWS = 1 << 16


def covering_masks(radius: int) -> list[int]:
    """The 64-bit masks of the tables, as signed numbers (Spark's long)."""
    size = 2 ** (radius + 1)
    vectors = [1 + i % (size - 1) for i in range(64)]
    masks = []
    for v in range(1, size):
        mask = sum(1 << i for i, vector in enumerate(vectors) if (vector & v).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash as an unsigned number; 0 for a text without words."""
    counts, total, carried = np.zeros(64, np.int64), 0, []
    for words in word_blocks(text):
        words = carried + words
        grams = zip(*(words[i:] for i in range(shingle_words)))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(HASH_SEED)), np.uint64)
        for at in range(0, len(hashes), _SUM_ROWS):
            part = hashes[at : at + _SUM_ROWS].view(np.uint8).reshape(-1, 8)
            counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
        carried = words[len(words) - shingle_words + 1 :] if len(words) >= shingle_words else words
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(carried), HASH_SEED) if carried else 0
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes(), shingle_words) for t in batch.column(0)]
            columns = [*batch.columns[1:], pa.array(np.array(found, np.uint64).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[1:], "fingerprint"])

    return run


def spanning_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links (member, smallest member of its group) for groups joined within ``radius`` bits."""
    rest, links = np.sort(members), []
    while len(rest) > 1:
        root, rest, queue = rest[0], rest[1:], [rest[0]]
        while queue and len(rest):
            # Unsigned, since of a negative number the bits of its absolute value would be counted.
            near = np.bitwise_count((rest ^ queue.pop()).view(np.uint64)) <= radius
            if near.any():
                reached, rest = rest[near], rest[~near]
                queue.extend(reached)
                links.extend((int(r), int(root)) for r in reached)
    return links


def _bucket_links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for members in batch.column(0):
                links += spanning_links(members.values.to_numpy(), radius)
            pairs = np.array(sorted(set(links)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return run


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that join all ``fingerprint`` values of ``distinct`` within ``radius`` bits."""
    tables = [
        F.struct(F.lit(t).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for t, m in enumerate(covering_masks(radius))
    ]
    hashed = distinct.select("fingerprint", F.explode(F.array(*tables)).alias("t")).select("fingerprint", "t.*")
    shared = hashed.groupBy("mask", "bits").count().where("count > 1")
    parts = F.ceil(F.col("count") / block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    buckets = (
        hashed.join(shared, ["mask", "bits"])
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("mask", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    return buckets.select("members").mapInArrow(_bucket_links(radius), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: tuple[str, ...] = (),
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """One row per document: id, ``carry``, ``fingerprint``, ``component_id`` and ``group``.

    ``group`` is the smallest fingerprint of the document's component.
    ``component_id`` is the smallest id among the documents that can be reached
    over links of at most ``radius`` differing bits. Null and empty texts have
    fingerprint 0, a text shorter than a shingle that of all its words. Null
    ids never name a component unless it has no other. An empty table gives no
    rows. Raises ValueError if ``id_col`` or ``carry`` is named like one of the
    new columns.
    """
    refuse_clashes([id_col, *carry], ("fingerprint", "component_id", "group"))
    text = free_name(docs, "_text")
    rows = docs.select(text_of(text_col).alias(text), *map(names.col, [id_col, *carry]))
    schema = rows.drop(text).schema.add("fingerprint", "long")
    marked = stage(rows.mapInArrow(_fingerprints(shingle_words), schema), "fingerprints")
    distinct = stage(marked.groupBy("fingerprint").agg(F.min(names.col(id_col)).alias("_least")), "distinct")
    groups = connected_components(fingerprint_links(distinct, radius))
    labelled = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_least", F.coalesce("component", "fingerprint").alias("group")
    )
    least = labelled.groupBy("group").agg(F.min("_least").alias("component_id"))
    # Staged, so that the last join stands alone and Spark can split a fingerprint with very many rows.
    by_print = stage(labelled.join(least, "group").select("fingerprint", "component_id", "group"), "components")
    return marked.join(by_print, "fingerprint").select(
        *map(names.col, [id_col, *carry]), "fingerprint", "component_id", "group"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, one with the smallest id."""
    key = free_name(docs, "_key")
    keyed = docs.withColumn(key, content_key(id_col, text_col))
    found = near_duplicates(keyed, id_col, text_col, (key,), shingle_words, radius)
    first = found.where(names.col(id_col).eqNullSafe(F.col("component_id")))
    kept = first.groupBy("group").agg(F.min(names.col(key)).alias(key))
    return keep_rows(docs, id_col, text_col, kept.select(key))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and its group of near duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
