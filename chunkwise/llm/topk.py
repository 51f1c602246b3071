"""Exact top-k search by inner product, pruned with segment statistics.

A vector is cut into segments, and each segment is known by its mean and
standard deviation. These give a lower bound of the distance between two
vectors, and with their lengths an upper bound of the inner product. Few long
segments rule out most candidates cheaply, more and shorter ones rule out
further candidates, and only for the survivors is the exact product computed.

Queries and candidates are packed into blocks and laid out as a grid with a
query block for each row and a candidate block for each column. Every cell is
work of its own, so no task needs more than two blocks at once and all cores
share the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkwise.functions import names
from chunkwise.jobs.common import read_table
from chunkwise.llm.common import stage

K = 20
QUERY_EVERY = 20  # every row whose id is divisible by this is a query
SEGMENTS = (4, 16)
BLOCK_ROWS = 4096
TILE = 256


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, weighted by the root of their length.

    The inner product of two such rows is at least that of the vectors.
    """
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    weights = np.sqrt([p.shape[1] for p in parts])
    means = np.stack([p.mean(axis=1) if p.shape[1] else np.zeros(len(p)) for p in parts], axis=1)
    spreads = np.stack([p.std(axis=1) if p.shape[1] else np.zeros(len(p)) for p in parts], axis=1)
    return np.hstack([means * weights, spreads * weights])


def best_matches(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``k`` best candidates' places and products (-inf: none).

    Candidates are sorted by id, so that of equal products the smaller id comes first.
    """
    places = np.full((len(queries), k), -1)
    scores = np.full((len(queries), k), -np.inf)
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in SEGMENTS]
    lengths = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    slack = 1e-9 * (1 + lengths[0] * lengths[1].max(initial=0))
    for start in range(0, len(vectors), TILE):
        rows, columns = np.arange(len(queries)), np.arange(start, min(start + TILE, len(vectors)))
        for of_queries, of_vectors in levels:
            bounds = of_queries[rows] @ of_vectors[columns].T + slack[rows, None]
            possible = bounds > scores[rows, -1:]
            rows, columns = rows[possible.any(axis=1)], columns[possible.any(axis=0)]
        if not len(rows) or not len(columns):
            continue
        exact = queries[rows] @ vectors[columns].T
        exact[query_ids[rows, None] == ids[columns]] = -np.inf
        better = (exact > scores[rows, -1:]).any(axis=1)
        rows, exact = rows[better], exact[better]
        merged = np.hstack([scores[rows], exact])
        order = np.argsort(-merged, axis=1, kind="stable")[:, :k]
        scores[rows] = np.take_along_axis(merged, order, axis=1)
        at = np.hstack([places[rows], np.broadcast_to(columns, exact.shape)])
        places[rows] = np.take_along_axis(at, order, axis=1)
    return places, scores


def _blocks(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                matrix = np.zeros((part.num_rows, width))
                for row, vector in zip(matrix, part.column(1)):
                    values = vector.values.to_numpy()
                    row[: len(values)] = values
                ids = part.column(0).to_numpy()
                order = np.argsort(ids, kind="stable")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[order].tobytes()]), pa.array([matrix[order].tobytes()])], names=["ids", "vectors"])

    return run


def _search(width: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *data in zip(*(c.to_pylist() for c in batch.columns)):
                query_ids, ids = np.frombuffer(data[0], np.int64), np.frombuffer(data[2], np.int64)
                queries, vectors = (np.frombuffer(d).reshape(-1, width) for d in (data[1], data[3]))
                places, scores = best_matches(query_ids, queries, ids, vectors, k)
                rows, ranks = np.nonzero(scores > -np.inf)
                found = (np.full(len(rows), block), rows, query_ids[rows], ids[places[rows, ranks]],
                         scores[rows, ranks])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in found], names=["block", "place", "query_id", "vec_id", "score"])

    return run


def is_finite_vector(vector: Column) -> Column:
    """Whether a vector is present and all of its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = K, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` best vectors by inner product: ``query_id, rank, vec_id, score``.

    Both tables have an integer id and an array of numbers. A query does not
    find rows with its own id. Equal scores go to the smaller id. Rows without
    an id or with a null, missing, NaN or infinite component take no part;
    shorter vectors count as filled up with zeros. A repeated query row gets a
    list of its own, a repeated candidate can appear as often as it occurs. An
    empty table gives no rows.
    """
    vector = names.col(vector_col).cast("array<double>")
    sides = [t.select(names.col(id_col).cast("long").alias("id"), vector.alias("vector"))
             .where(F.col("id").isNotNull() & is_finite_vector(F.col("vector"))) for t in (queries, vectors)]
    sizes = [s.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first() for s in sides]
    width = max(1, sizes[0][1], sizes[1][1])
    counts = [max(1, -(-n // BLOCK_ROWS)) for n, _ in sizes]
    asked, offered = (
        s.repartition(n).mapInArrow(_blocks(width), "ids binary, vectors binary") for s, n in zip(sides, counts))
    row, column = (F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int") for n in counts)
    every_row, every_column = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in counts)
    asked = stage(asked.select(F.monotonically_increasing_id().alias("key"), row.alias("row"), "*"), "queries")
    asked = asked.toDF("key", "row", "query_ids", "queries").withColumn("column", every_column)
    # Spark would judge the queries by their size before they are copied to every column, and broadcast all copies.
    pairs = offered.withColumn("column", column).withColumn("row", every_row).join(asked.hint("merge"), ["row", "column"])
    found = pairs.select("key", "query_ids", "queries", "ids", "vectors").mapInArrow(
        _search(width, k), "block long, place long, query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, with components in steps of 1/64."""
    table = read_table(spark, data_dir, "embeddings")
    table = table.where(is_finite_vector(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    table = table.select("vec_id", steps.alias("embedding"))
    found = top_matches(table.where(F.col("vec_id") % QUERY_EVERY == 0), table)
    return found.withColumn("score", F.col("score").cast("long"))


# DuckDB: the same lists by comparing every query with every row.
SIMILAR_EMBEDDINGS_SQL = """
WITH steps AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(x::DOUBLE * 64)) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND vec_id IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM steps q JOIN steps c ON q.vec_id % 20 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, row_number() OVER best AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""
