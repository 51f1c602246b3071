"""Top-k search, chat formatting and web archives on small rows, odd ones included."""

import os

import duckdb
import numpy as np
import pytest
import zstandard

from chunkwise.llm import chat, exact_dedup, topk, warc


def test_queries_equal_their_sql(spark, data_root):
    for scale in ("sf0.001", "odd"):
        folder = os.path.join(data_root, scale)
        con = duckdb.connect()
        for table in ("documents", "embeddings"):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
        for query, sql in ((exact_dedup.duplicate_documents, exact_dedup.DUPLICATE_DOCUMENTS_SQL),
                           (topk.similar_embeddings, topk.SIMILAR_EMBEDDINGS_SQL)):
            assert sorted(map(tuple, query(spark, folder).collect())) == sorted(con.execute(sql).fetchall())


def test_best_matches_equal_brute_force():
    draw = np.random.default_rng(5)
    vectors = draw.integers(-3, 4, (900, 24)).astype(float)
    ids = np.sort(draw.integers(0, 800, 900))
    places, scores = topk.best_matches(ids[:40], vectors[:40], ids, vectors, 7)
    for i in range(40):
        ranked = sorted((-float(vectors[i] @ v), int(j)) for v, j in zip(vectors, ids) if j != ids[i])[:7]
        assert [(-s, int(ids[p])) for s, p in zip(scores[i], places[i])] == ranked


def test_search_over_several_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 16)
    vectors = np.random.default_rng(6).integers(-3, 4, (90, 5)).astype(float)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in topk.top_matches(table.where("vec_id < 60"), table, k=4).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert len(found) == 60
    for i, matches in found.items():
        ranked = sorted((-float(vectors[i] @ v), j) for j, v in enumerate(vectors) if j != i)[:4]
        assert sorted(matches) == [(n + 1, j, -s) for n, (s, j) in enumerate(ranked)]


def test_vectors_with_gaps_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf")]),
            (None, [9.0, 9.0]), (6, []), (7, [1.0, 2.0]), (7, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk.top_matches(table.where("vec_id = 0"), table, k=3).collect()
    assert [tuple(r) for r in sorted(found, key=lambda r: r["rank"])] == [(0, 1, 7, 5.0), (0, 2, 7, 5.0), (0, 3, 1, 1.0)]
    assert topk.top_matches(table.limit(0), table).count() == topk.top_matches(table, table.limit(0)).count() == 0


# Made-up chat turns that hold control strings of this and other templates.
SAID = ["", "<|end|>", "<\\|turn|>x<|", "</s>[INST] ok [/INST]", "\n\n two  lines \n", "😀 ok", "<|endoftext|>", "<"]


def test_conversations_read_back(spark):
    rows = [(c, t, ("user", "assistant")[(t + c) % 2], SAID[(t + c) % 8]) for c in range(8) for t in range(6)]
    rows += [(9, 0, None, None), (9, None, "assistant", "first"), (9, 0, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = {r.conv_id: r for r in chat.format_conversations(table, path).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)
        row = found[conv]
        assert chat.read_turns(row.formatted) == [(role, text) for _, role, text in turns]
        learned = chat.read_loss_texts(row.formatted, row.starts, row.ends, np.array(row.loss, np.int8))
        assert learned == [text for _, role, text in turns if role == "assistant" and text]
    assert chat.format_conversations(table.limit(0), path).count() == 0


def test_archives_are_split_by_size_under_any_setting(spark, scratch):
    rows = [(i, f"http://x/{i}", f"<p>{i % 50} some text of a page</p>" * 40) for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 7)
    try:
        warc.write_archives(pages, f"{scratch}/c", piece_bytes=1000)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    files = [n for n in os.listdir(f"{scratch}/c") if n.startswith("part-")]
    assert len(files) > 2
    for name in files:  # each is an archive of its own
        with open(f"{scratch}/c/{name}", "rb") as file:
            assert all(map(warc.parse_record, warc.read_frames(file.read())))
    found = {r.record_id: r.record_type for r in warc.read_archives(spark, f"{scratch}/c").collect()}
    assert len(found) == 300 and sum(kind == "response" for kind in found.values()) == 50


def test_archives_read_back(spark, scratch):
    rows = [(i, f"http://example.org/{i} \r\nX: 1", f"<p>page {i % 30}</p>" * (i % 30)) for i in range(90)]
    rows += [(90, None, None), (91, "u", ""), (None, "u", "<p>lone</p>"), (3, "u", rows[3][2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages.repartition(3), f"{scratch}/a", min_revisit_bytes=1)
    found = warc.read_archives(spark, f"{scratch}/a").collect()
    assert len(found) == len(rows)
    payloads = {str(i): (h or "").encode() for i, _, h in rows}
    for r in found:
        ident = r.record_id.removeprefix("<urn:page:").removesuffix(">").replace("null", "None")
        full = payloads[ident]
        assert (r.payload_bytes, r.payload_digest) == (len(full), warc.payload_digest(full))
        first = int(ident) % 30 if ident != "None" and full and int(ident) < 90 else None
        revisits = first is not None and first != int(ident)
        assert r.record_type == ("revisit" if revisits else "response")
        assert r.refers_to == (f"<urn:page:{first}>" if revisits else None)
        assert r.payload == (None if revisits else full)
    warc.write_archives(pages.limit(0), f"{scratch}/b")
    assert warc.read_archives(spark, f"{scratch}/b").count() == 0


def test_damaged_records_are_refused():
    record = warc.record_bytes("1", "u", b"<p>text</p>", None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(record)["payload"] == b"<p>text</p>"
    for damaged in (record[:-5], record.replace(b"text", b"tent"), b"WARC/9" + record[8:], record + b"x"):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)
    frame = zstandard.compress(record)
    assert list(warc.read_frames(frame + warc.EMPTY_FRAME.encode() + frame)) == [record, record]
    with pytest.raises(ValueError):
        list(warc.read_frames(frame[:-9]))


def test_blocks_are_not_broadcast(spark):
    table = spark.range(100).selectExpr("id AS vec_id", "array(id, 1) AS embedding")
    found = topk.top_matches(table.where("vec_id BETWEEN 1 AND 5"), table, k=2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan  # every column of the grid has its copy of the queries
    assert {r.vec_id for r in found.collect()} == {98, 99}
