"""Group spelling variants: words one edit apart, led to the most frequent form.

All words one edit apart are found by scanning sorted vocabulary. A word is
compared with the list from top to bottom; the rows of its edit matrix (only
the three cells around the diagonal, enough for one edit) stay valid for as
many letters as a word shares with the one before it. Once a prefix is more
than one edit away, every word that starts with it is skipped.

To share this among tasks, words are cut into windows of three letters. A
single edit lies in one window, so both words agree before and after it: words
are dealt by what surrounds a window, and each such list is scanned on its own.
Lists stay short however large the vocabulary is, since they differ in three or
four letters only.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from math import ceil, log
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.functions import names
from chunkwise.llm.common import stage

WINDOW = 3
MIN_LENGTH = 7
MIN_COUNT = 2
FORM_RATIO = 10  # a form occurs at least so many times as often as its variant
WORDS_PER_TASK = 50_000
_BATCH = 50_000
_KNOWN_WORDS = 200_000
_PIECE = 1 << 22
WORD = re.compile(f"[A-Za-zÀ-ÿ]{{{MIN_LENGTH},}}")
_NO_LETTER = re.compile("[^A-Za-zÀ-ÿ]")
_LAST = "\U0010ffff"


def text_pieces(text: str) -> Iterator[str]:
    """The text in pieces of about 4 MB, never cut within a word."""
    start = 0
    while start < len(text):
        gap = _NO_LETTER.search(text, start + _PIECE)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: Counter[str] = Counter()

    def flush() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays(
            [pa.array(known.keys(), pa.string()), pa.array(known.values(), pa.int64())], names=["word", "n"])
        known.clear()
        return rows

    for batch in batches:
        for text in batch.column(0):
            for piece in text_pieces(text.as_buffer().to_pybytes().lower().decode()):
                known.update(WORD.findall(piece))
                if len(known) > _KNOWN_WORDS:
                    yield flush()
    yield flush()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` of all words of at least 7 Latin letters that occur twice or more.

    A word is a maximal run of letters; A-Z count as a-z. Null texts have no words.
    """
    texts = docs.where(names.col(text_col).isNotNull()).select(names.col(text_col).cast("binary"))
    counted = texts.mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= MIN_COUNT)


def one_edit_away(words: list[str], shared: list[int], query: str) -> list[int]:
    """Places in the sorted list ``words`` that are exactly one edit from ``query``.

    ``shared[i]`` is the number of letters that word ``i`` shares with the one before it.
    """
    padded, found = f"\0{query}\0\0", []
    rows = [(2, 0, 1)] * (len(query) + 3)
    at = depth = 0
    while at < len(words):
        word = words[at]
        before, same, after = rows[depth]
        while depth < len(word):
            letter = word[depth]
            before = min(same + 1, before + (letter != padded[depth]))
            same = min(after + 1, before + 1, same + (letter != padded[depth + 1]))
            after = min(same + 1, after + (letter != padded[depth + 2]))
            depth += 1
            if before > 1 and same > 1 and after > 1:
                at += 1
                if at < len(words) and shared[at] >= depth:
                    at = bisect_left(words, word[:depth] + _LAST, at)
                depth -= 1
                break
            rows[depth] = before, same, after
        else:
            if (before, same, after)[len(query) - len(word) + 1] == 1:
                found.append(at)
            at += 1
        if at < len(words):
            depth = min(depth, shared[at])
    return found


def _scan_list(short: int, before: str, after: str, rows: list[tuple[str, int]]) -> Iterator[tuple[str, str, int]]:
    """Both directions of every pair one edit apart whose shorter word has ``short`` letters."""
    size = short - len(before) - len(after)
    words, counts = zip(*rows)
    shared = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))]
    for word, n in rows:
        if len(word) != size:
            continue
        for at in one_edit_away(words, shared, word):
            other = words[at]
            if len(other) > size:
                if after and other.startswith(word):
                    continue  # the added letter also fits into the next window, whose list has this pair
                yield before + other + after, before + word + after, n
            yield before + word + after, before + other + after, counts[at]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found: list[tuple[str, str, int]] = []

    def flush() -> pa.RecordBatch:
        columns = zip(*found) if found else ([], [], [])
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))]
        found.clear()
        return pa.RecordBatch.from_arrays(arrays, names=["word", "near", "near_n"])

    for key, members in groupby(rows, key=lambda row: row[:3]):
        listed = [row[3:] for row in members]
        if len(listed) > 1:
            for pair in _scan_list(*key, listed):
                found.append(pair)
                if len(found) >= _BATCH:
                    yield flush()
    yield flush()


def near_words(words: DataFrame, n_words: int) -> DataFrame:
    """Every ordered pair of ``words`` (``word``, ``n``; no repeats) exactly one edit apart, once.

    Columns ``word``, ``near`` and ``near_n``. ``n_words`` sizes the tasks.
    """
    spark = words.sparkSession
    length, short, part = F.length("word"), F.col("short"), F.col("part")
    parts = F.ceil(short / WINDOW).cast("int")
    start = F.floor(short * part / parts).cast("int")
    rest = short - F.floor(short * (part + 1) / parts).cast("int")
    # A word meets words of its own length and longer ones in its own lists, shorter ones in theirs.
    dealt = (
        words.where(length > 0).select("word", "n", F.explode(F.array(length, length - 1)).alias("short"))
        .where(short > 0)
        .select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
        .select("short", F.substring("word", F.lit(1), start).alias("before"),
                F.substring("word", length - rest + 1, rest).alias("after"),
                F.substring("word", start + 1, length - rest - start).alias("window"), "n")
    )
    key = ["short", "before", "after"]
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(n_words / WORDS_PER_TASK))
    dealt = dealt.repartition(tasks, *key).sortWithinPartitions(*key, "window")
    return dealt.mapInArrow(_scan, "word string, near string, near_n long")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each word with its frequent form, if it is a variant of one, and the root that forms lead to.

    ``words`` has distinct ``word`` and its count ``n``. Columns: ``word``, ``form`` (the near
    word of largest ``n``, of equal ones the first in code-point order, if it occurs ten times
    as often as the word; else null), ``root`` (the last of word, form, form of the form and so
    on), ``n``, ``n_near`` (words one edit away), ``form_n``. An empty table gives no rows.
    """
    n_words, largest = words.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(1))).first()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words, n_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= FORM_RATIO * F.col("n")
    linked = stage(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "variants")

    # Each form is ten times as frequent as the last, which bounds the chain; every join doubles the way covered.
    roots = linked.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log(max(log(largest, FORM_RATIO), 1), 2))):
        onward = roots.toDF("root", "next")
        roots = stage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
