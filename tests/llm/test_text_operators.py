"""Duplicates, packing, sharding, quality and encoding on small rows, odd ones included."""

import os
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from chunkwise.llm import bpe, exact_dedup, lexicon, packing, quality, sharding, simhash
from chunkwise.llm.common import text_of
from chunkwise.llm.components import connected_components
from chunkwise.llm.language_model import HiddenMarkov, expected_counts, log_likelihoods, score_texts

SCHEMA = "doc_id long, text string, kept string, _key int, recipe int"
LONG = " ".join(f"word{i**3 % 99991}" for i in range(20_000))
# Made-up texts: nulls, blanks, ties, repeated rows, control strings and scripts that split oddly.
TEXTS = [None, "", "  \n", "one", "one", "One two", LONG, LONG, LONG + " end", "a<|endoftext|>b", "x y\x85z\x1cq",
         "É́ ΣΑΣ İ ẞ don't I'LL 1234", "日本語 😀 각", "a" * 3000, "!!!???...'s"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "own", i, None) for i, t in enumerate(TEXTS)] + [(3, "one", "own", 3, None), (None, "one", None, 0, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates(docs, empty):
    rows = docs.select("doc_id", "text").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.text or "", []).append(r.doc_id)
    found = exact_dedup.exact_duplicates(docs.select("doc_id", "text")).collect()
    expected = []
    for ids in groups.values():
        best = max(i for i in ids if i is not None)
        expected += [(i, best, len(ids), i == best) for i in ids]
    key = lambda r: (r[1], r[0] is not None, r[0] or 0)
    assert sorted([tuple(r)[:4] for r in found], key=key) == sorted(expected, key=key)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(groups)
    assert exact_dedup.exact_duplicates(empty).count() == exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_clashing_identifiers_are_made_longer(spark):
    texts = spark.range(400).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    assert not exact_dedup.ids_are_unique(texts.select("text"), 1)
    found = exact_dedup.exact_duplicates(texts, id_bytes=1)
    assert found.where("kept").count() == 400 and found.where("length(recipe) > 1").count() == 400


def test_chunks_join_to_the_text_and_follow_content():
    data = LONG.encode()

    def cut(d):
        marks = exact_dedup.boundary_marks(np.frombuffer(d, np.uint8))
        ends = list(exact_dedup.chunk_ends(marks, 0, len(d)))
        return [d[a:b] for a, b in zip([0, *ends], ends)]

    chunks, shifted = cut(data), cut(b"new words first " + data)
    assert b"".join(chunks) == data and len(chunks) > 10
    assert len(set(chunks) & set(shifted)) > len(chunks) / 2
    assert max(map(len, cut(b"a" * 300_000))) <= exact_dedup.MAX_CHUNK


def test_covering_masks_miss_no_pair():
    masks = simhash.covering_masks(3)
    flips = [(1 << a) | (1 << b) | (1 << c) for a, b, c in combinations(range(64), 3)]
    assert all(any(not flip & (m % (1 << 64)) for m in masks) for flip in flips)


def test_links_count_all_64_bits():
    for bits, near in (((63, 0), True), ((63, 62, 1), True), ((60, 61, 62, 63), False)):
        flip = np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)
        assert bool(simhash.spanning_links(np.append(flip, 0), 3)) == near


@pytest.mark.parametrize("block", [2, 2048])
def test_links_join_all_near_fingerprints(spark, block):
    draw = np.random.default_rng(1)
    drawn = draw.integers(0, 2**64, 20, np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (2, 12, 10), np.uint64)
    flips[:, 0] = np.uint64(1) << np.array([[63], [0]], np.uint64)
    near = drawn[:10] ^ flips[0] ^ flips[1]
    values = sorted(set(np.append(drawn, near).view(np.int64).tolist()))
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.fingerprint_links(table, block=block)).collect()}
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(values, 2):
            if ((a ^ b) % 2**64).bit_count() <= 3 and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    assert {v: found.get(v, v) for v in values} == label


def test_near_duplicates(docs, empty):
    kept = simhash.drop_near_duplicates(docs)
    texts = [r.text or "" for r in kept.collect()]
    assert kept.columns == docs.columns and len(texts) == len(set(texts))
    assert texts.count("one") == 1 and sum(t.startswith("word0") for t in texts) == 1
    assert sum(not t.strip() for t in texts) == 1
    assert simhash.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).selectExpr("id AS a", "id + 1 AS b")
    found = connected_components(chain).collect()
    assert {r.node for r in found} == set(range(1, 61)) and {r.component for r in found} == {0}


def test_packing_keeps_every_token_once(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack_documents(docs.where("doc_id <> 3"), path, window=64).collect()
    pieces, windows = {}, {}
    for p in packed:
        pieces.setdefault(p.doc_id, []).append(p)
        windows.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
    for i, text in enumerate(TEXTS):
        if i != 3:
            ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in sorted(pieces[i], key=lambda p: p.start)])
            assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for held in windows.values():
        held.sort()
        assert [o for o, _ in held] == list(np.cumsum([0, *(n for _, n in held)])[:-1])
        assert sum(n for _, n in held) <= 64
    assert sum(sum(n for _, n in held) < 64 for held in windows.values()) <= 3  # one for each partition
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_takes_very_long_white_space(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    text = "one" + " " * 2_000_000 + "two<|endoftext|>"
    packed = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).collect()
    ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in sorted(packed, key=lambda p: p.start)])
    assert ids.tolist() == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 0]


def test_shards_are_even_and_keep_groups(spark, docs, empty):
    many = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', cast(id * 7919 % 1009 AS int)) AS text")
    found = sharding.shard_documents(many, shards=8).collect()
    sizes, slots = [0] * 8, {}
    for r in found:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(sizes) - min(sizes) < 0.01 * max(sizes)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    by_text = {}
    for r in sharding.shard_documents(docs, carry=("text",)).collect():
        by_text.setdefault(r.text or "", set()).add(r.shard)
    assert all(len(s) == 1 for s in by_text.values())
    assert sharding.shard_documents(empty).count() == 0


def test_shards_over_several_levels(spark):
    groups = spark.range(500).selectExpr("cast(id AS string) AS item", "id * 37 % 101 + 1 AS bytes")
    dealt = sharding.balanced_shards(groups, 4, bucket_items=20).join(groups, "item").groupBy("shard").sum("bytes")
    sums = [r[1] for r in dealt.collect()]
    assert len(sums) == 4 and max(sums) - min(sums) <= 101


def test_small_groups_fill_up_beside_a_large_one(spark):
    large = 3000  # 2% of all bytes, with an even share of 2.5%
    groups = spark.range(3000).selectExpr("cast(id AS string) AS item", f"if(id = 7, {large}, id * 37 % 97 + 1) AS bytes")
    dealt = sharding.balanced_shards(groups, 40, bucket_items=200).join(groups, "item").groupBy("shard").sum("bytes")
    sums = [r[1] for r in dealt.collect()]
    assert len(sums) == 40 and max(sums) - min(sums) <= 97


def test_quality_on_held_out_rows(spark, empty):
    good = "The river runs past the old mill, and people walk there in the evening. "
    rows = [(f"{good * (i % 5 + 1)} {i}", 1) for i in range(120)] + [("buy&&& now### " * (i % 9 + 3), 0) for i in range(60)]
    labelled = spark.createDataFrame([*rows, (None, None), ("", 1)], "text string, label int")
    measured = lambda rows: rows.withColumn("statistics", quality.statistics_column(text_of("text")))
    model = quality.fit_quality(measured(labelled.where("label IS NULL OR length(text) % 3 > 0")))
    scored = quality.score_documents(labelled.where("length(text) % 3 = 0"), model).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.3) == (r.label == 1) for r in scored if r.text) > 0.95 * len(scored) - 1
    assert quality.fit_quality(measured(empty.selectExpr("text", "1 AS label"))).levels[0] == 0.5
    assert quality.score_documents(empty, model).count() == 0


def test_isotonic_pools_what_falls():
    assert quality.isotonic(np.array([0, 3, 1, 4]), np.array([4, 4, 4, 4])).tolist() == [0, 0.5, 0.5, 1]


def test_lexicon_finds_its_words_only(tmp_path):
    entries = {w.encode(): [len(w), i] for i, w in enumerate(["a", "ab", "tab", "tabs", "abs", "é", "stab", "stabs"])}
    path = tmp_path / "lexicon.bin"
    path.write_bytes(lexicon.compile_lexicon(entries))
    found = lexicon.Lexicon(str(path))
    words = [*entries, b"", b"t", b"tabss", b"zz"]
    outputs = [found.output(r).tolist() if r >= 0 else None for r in found.ranks(words)]
    assert outputs == [*entries.values(), None, None, None, None]
    path.write_bytes(lexicon.compile_lexicon({}))
    assert lexicon.Lexicon(str(path)).ranks([b"a"]).tolist() == [-1]


def test_encoding_equals_the_tokenizer(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for r in bpe.decode_documents(bpe.encode_documents(docs, path, text_col="text"), path).collect():
        if r.doc_id is not None:
            ids = tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
            assert np.frombuffer(r.ids, "<u4").tolist() == ids
            assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(empty, path).count() == 0


def test_likelihood_equals_the_sum_over_all_paths():
    draw = np.random.default_rng(3)

    def share(*shape):
        x = draw.uniform(size=shape)
        return x / x.sum(axis=-1, keepdims=True)

    model = HiddenMarkov(share(2), share(2, 2), np.ascontiguousarray(share(2, 5).T))
    classes, lengths = draw.integers(0, 5, 9), np.array([4, 1, 4])
    for got, part in zip(log_likelihoods(model, classes, lengths), np.split(classes, [4, 5])):
        total = 0.0
        for path in np.ndindex(*[2] * len(part)):
            p = model.start[path[0]] * model.emit[part[0], path[0]]
            for before, state, seen in zip(path, path[1:], part[1:]):
                p *= model.move[before, state] * model.emit[seen, state]
            total += p
        assert got == pytest.approx(np.log10(total))
    counts = expected_counts(model, classes, np.array([0, 4, 5]), lengths)
    assert counts[:, :5].sum() == pytest.approx(9) and counts[:, 5:7].sum() == pytest.approx(6)
    assert counts[:, 7].sum() == pytest.approx(3)


def test_language_model_on_odd_rows(docs, empty):
    rows = score_texts(docs, docs.doc_id % 2 == 1, rounds=2).collect()
    assert len(rows) == docs.count() and all(np.isfinite(r.score) and r.score < 0 for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (0, 1, 2)} == {1}
    assert score_texts(empty, empty.doc_id > 0, rounds=1).count() == 0


def test_thousands_of_shards_are_even():
    sizes = np.random.default_rng(2).integers(1, 2000, 60_000)
    sums = np.bincount(sharding.difference(sizes, 4000), sizes, 4000)
    assert sums.max() < 1.05 * sizes.sum() / 4000 and sums.min() > 0.95 * sizes.sum() / 4000
    assert sharding.difference(np.array([5, 3, 3]), 4).tolist() == [0, 1, 2]
    assert sharding.difference(np.array([], int), 4).tolist() == []


def test_memory_of_words_stays_bounded(monkeypatch):
    class Recorded:  # stands for the tokenizer and the lexicon: no word is frequent, ids are lengths
        def encode_batch_fast(self, words, add_special_tokens):
            return [type("Encoding", (), {"ids": [len(w)]}) for w in words]

        def ranks(self, words):
            return np.full(len(words), -1)

    monkeypatch.setattr(bpe, "KNOWN_BYTES", 5000)
    memory = bpe.WordMemory(Recorded(), Recorded())
    for i in range(300):
        words = [b"%d" % i * 300, *(b"w%d" % (10 * i + k) for k in range(10))]
        assert memory.encode([words, words[:1], []]) == [
            b"".join(len(w).to_bytes(4, "little") for w in words), len(words[0]).to_bytes(4, "little"), b""]
        assert sum(map(len, memory.known)) == memory.size < 5100


def test_clashing_names_are_refused(docs):
    for name, operator in (("Size", sharding.shard_documents), ("recipe", exact_dedup.exact_duplicates),
                           ("group", simhash.near_duplicates)):
        with pytest.raises(ValueError, match=name.lower()):
            operator(docs.withColumn(name, text_of("text")), carry=(name,))
