import re
from collections import Counter
from math import log10

import pytest

from chunkwise.llm import language_model
from chunkwise.llm.language_model import score_texts

# Made-up texts: one word in nearly all of them, a very long word, repeated rows, no words at all.
TEXTS = ["The cat sat", "the DOG sat\n", None, "", " \t", "the " * 900 + "end", "x" * 70_000 + " the", "the cat sat on é"] * 3


@pytest.mark.parametrize("block_words", [5, 1 << 22])
def test_word_counts_equal_a_plain_count(spark, monkeypatch, block_words):
    monkeypatch.setattr(language_model, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(language_model, "OWN_CLASSES", 8)  # only some words are frequent enough for their own class
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    rows = score_texts(docs, docs.doc_id % 4 != 1, states=2, rounds=2).collect()

    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [""] for t in TEXTS]
    counts = Counter(w for i, text in enumerate(words) if i % 4 != 1 for w in text)
    total = sum(counts.values())
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = words[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(text), sum(w in counts for w in text))
        assert row.train_tokens == total and row.score < 0
        assert row.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in text))


def test_one_word_texts_have_probabilities_that_add_up(spark, monkeypatch):
    monkeypatch.setattr(language_model, "OWN_CLASSES", 4)
    monkeypatch.setattr(language_model, "SHARED_CLASSES", 1)  # so all unseen words are one word
    texts = ["a", "a", "a", "a b", "b a", "c d", "", "never seen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    probe = spark.createDataFrame([(100 + i, w) for i, w in enumerate(["", "a", "b", "c", "d", "unseen"])], docs.schema)
    rows = score_texts(docs.union(probe), docs.doc_id < 7, states=2, rounds=3).where("doc_id >= 100").collect()
    total = sum(10**r.score for r in rows)
    assert 0.3 < total < 1  # texts of two and more words have the rest
