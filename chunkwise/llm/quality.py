"""Score documents for quality with a kernel model over text statistics.

Random Fourier features approximate a Gaussian kernel over a document's
statistics. The normal equations of ridge regression are sums over rows, so
each partition adds up its own and only those sums meet; the solved scores are
then calibrated by isotonic regression, which makes them probabilities without
changing their order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.functions import names
from chunkwise.jobs.common import read_table
from chunkwise.llm.common import SUMS_SCHEMA, add_up, stage, sum_rows, text_of, word_blocks

FOURIER_FEATURES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
CALIBRATION_BINS = 1000
SEED = 7
THRESHOLD = 0.3
_SYMBOLS = b"#$%&*+=<>@\\^_|~{}[]"
_SENTENCE = b".,;:?"


def text_statistics(data: bytes) -> list[float]:
    """Shares and averages that tell prose from repeated, shouted or garbled text."""
    size = len(data) + 1.0
    without = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    upper, lower = without(bytes(range(65, 91))), without(bytes(range(97, 123)))
    high = without(bytes(range(128, 256)))
    lines = data.split(b"\n")
    words = repeats = bare = short = distinct = 0
    for block in word_blocks(data):
        words += len(block)
        repeats += sum(starmap(eq, zip(block, block[1:])))
        counted = Counter(block)
        distinct += len(counted)
        bare += sum(n for w, n in counted.items() if not w.strip(_SYMBOLS))
        short += sum(n for w, n in counted.items() if len(w) <= 3)
    total = words + 1.0
    return [
        np.log1p(words), np.log1p(size / total), upper / (upper + lower + high + 0.01), high,
        without(bytes(range(48, 58))) ** 0.5, without(_SYMBOLS) ** 0.5, without(b"|") ** 0.5, without(b"!") ** 0.5,
        without(_SENTENCE), repeats / total, (repeats / total) ** 0.5, bare / total, short / total,
        distinct / total, len(set(lines)) / len(lines), np.log1p(total / len(lines)),
    ]


STATISTICS = len(text_statistics(b""))


def statistics_column(text: Column) -> Column:
    """The statistics of a text column as an array."""

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t.encode()) for t in texts])

    return statistics(text)


@dataclass
class QualityModel:
    """Everything a score needs: a few arrays of fixed size, whatever the corpus."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None  # of the Fourier features, with the constant last
    levels: np.ndarray | None = None  # calibrated score by bin of the raw score

    def fourier(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        draw = np.random.default_rng(SEED)
        directions = draw.normal(size=(STATISTICS, FOURIER_FEATURES)) / KERNEL_WIDTH
        phases = draw.uniform(0, 2 * np.pi, FOURIER_FEATURES)
        scaled = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ directions + phases) * np.sqrt(2 / FOURIER_FEATURES)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def bins(self, statistics: np.ndarray) -> np.ndarray:
        """The calibration bin of each row's raw score."""
        raw = np.clip(self.fourier(statistics) @ self.weights, -0.5, 1.5)
        return ((raw + 0.5) / 2 * (CALIBRATION_BINS - 1)).round().astype(int)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated probabilities of a good document."""
        return self.levels[self.bins(statistics)]


def isotonic(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rising shares of positives by bin: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for good, n in zip(positives, counts):
        pools.append([good, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(bins), good / n) for good, n, bins in pools])


def _normal_equations(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOURIER_FEATURES + 2, FOURIER_FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                waves = model.fourier(np.stack(batch.column(0).to_numpy(False)))
                rows = np.column_stack([waves, batch.column(1).to_numpy()])
                total += rows.T @ rows
        yield sum_rows(total)

    return run


def document_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``doc_id`` and statistics of every document, staged.

    A few numbers stand for a text from here on, so that no join has to move texts.
    """
    return stage(docs.select("doc_id", statistics_column(text_of(text_col)).alias("statistics")), "statistics")


def fit_quality(labelled: DataFrame, label_col: str = "label") -> QualityModel:
    """Fit on the ``statistics`` of all rows whose label is 0 or 1 (others and nulls are left out).

    Without any such row every score is 0.5.
    """
    label = names.col(label_col).cast("double")
    rows = stage(labelled.select("statistics", label.alias("label")).where("label IN (0, 1)"), "labelled")
    each = [F.col("statistics")[i] for i in range(STATISTICS)]
    sums = rows.agg(F.count(F.lit(1)), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if not sums[0]:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FOURIER_FEATURES + 1),
                            np.full(CALIBRATION_BINS, 0.5))
    spread = np.array(sums[1 + STATISTICS :])
    model = QualityModel(np.array(sums[1 : 1 + STATISTICS]), np.where(spread > 1e-9, spread, 1.0))

    matrix = add_up(rows.mapInArrow(_normal_equations(model), SUMS_SCHEMA))
    penalty = RIDGE * sums[0] * np.eye(FOURIER_FEATURES + 1)
    penalty[-1, -1] = 1e-9
    model.weights = np.linalg.solve(matrix[:-1, :-1] + penalty, matrix[:-1, -1])

    @F.pandas_udf("int")
    def bin_of(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.bins(np.stack(statistics)))

    binned = rows.groupBy(bin_of("statistics").alias("bin")).agg(F.sum("label"), F.count("label")).collect()
    good, count = np.full(CALIBRATION_BINS, 1e-6), np.full(CALIBRATION_BINS, 2e-6)
    for at, positives, n in binned:
        good[at] += positives
        count[at] += n
    filled = np.flatnonzero(count > 1e-3)
    model.levels = np.interp(np.arange(CALIBRATION_BINS), filled, isotonic(good[filled], count[filled]))
    return model


def quality_score(model: QualityModel, statistics: Column) -> Column:
    """The model's score (0 to 1) of a column of statistics."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series([], dtype=float) if rows.empty else pd.Series(model.score(np.stack(rows)))

    return score(statistics)


def score_documents(
    docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """``docs`` with a score; null texts score as empty ones, which have a score too."""
    if score_col.lower() in {c.lower() for c in docs.columns}:
        raise ValueError(f"the table already has a column {score_col}")
    return docs.withColumn(score_col, quality_score(model, statistics_column(text_of(text_col))))


def with_labels(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and quality label of the documents outside the held-out fifth."""
    marks = labels.select("doc_id", F.col("quality").alias("label")).where("label IS NOT NULL")
    return measured.where(~held_out()).join(marks, "doc_id").select("statistics", "label")


def held_out() -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labelled ones."""
    measured = document_statistics(read_table(spark, data_dir, "documents"))
    model = fit_quality(with_labels(measured, read_table(spark, data_dir, "labels")))
    return measured.withColumn("score", quality_score(model, F.col("statistics"))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
