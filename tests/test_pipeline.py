import os

import pytest

from chunkwise.plans import versions
from chunkwise.plans.empty_files import split_header_only_files
from chunkwise.plans.pipeline import run_daily
from chunkwise.plans.versions import Publications
from pyspark.sql import types as T

COLUMNS = ["id", "name"]


def make_raw(root):
    # Made-up extract files for the test.
    os.makedirs(os.path.join(root, "raw", "2024", "01", "02"))
    os.makedirs(os.path.join(root, "raw", "2024", "01", "01"))
    with open(os.path.join(root, "raw", "2024", "01", "01", "a.csv"), "w", newline="") as f:
        f.write('id,name\r\n1,ann\r\n2,"b, ob"\r\n3,cy\r\n')
    with open(os.path.join(root, "raw", "2024", "01", "02", "b.csv"), "w", newline="") as f:
        f.write("name,id\nann,1\ndee,4\n\neve,5\n")


def published_rows(spark, path):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in COLUMNS])
    return sorted(tuple(r) for r in Publications(spark, path).read(schema).collect())


def test_daily_run_publishes_and_keeps_publication_on_failure(spark, tmp_path):
    raw = str(tmp_path / "land")
    make_raw(raw)
    published = str(tmp_path / "published")
    result = run_daily(spark, raw, str(tmp_path / "work"), published, COLUMNS, [1, 1])
    expected = [("1", "ann", 1), ("2", "b, ob", 1), ("3", "cy", 1), ("4", "dee", 2), ("5", "eve", 2)]
    assert published_rows(spark, published) == expected
    assert result.written == {1: 3, 2: 2}
    with pytest.raises(Exception):
        run_daily(spark, str(tmp_path / "missing"), str(tmp_path / "work2"), published, COLUMNS, [1, 1])
    assert published_rows(spark, published) == expected
    with pytest.raises(ValueError):
        run_daily(spark, raw, str(tmp_path / "work3"), published, COLUMNS, [1, 0])
    assert published_rows(spark, published) == expected


def test_failed_publish_keeps_the_old_rows(spark, tmp_path, monkeypatch):
    raw, published = str(tmp_path / "land"), str(tmp_path / "published")
    make_raw(raw)
    run_daily(spark, raw, str(tmp_path / "work"), published, COLUMNS, [1])
    before = published_rows(spark, published)

    def broken(df, path, *rest):
        df.limit(1).write.parquet(path)
        raise OSError("the store went away")

    monkeypatch.setattr(versions, "write_chunks", broken)
    with pytest.raises(OSError):
        run_daily(spark, raw, str(tmp_path / "work"), published, COLUMNS, [1, 1])
    assert published_rows(spark, published) == before
    assert Publications(spark, published).versions() == [1] and not Publications(spark, published).leftovers()


def test_versions_kept_and_restored(spark, tmp_path):
    work, schema = str(tmp_path / "work"), T.StructType([T.StructField("n", T.LongType())])
    found = Publications(spark, str(tmp_path / "published"), keep=3)
    assert found.current() is None
    with pytest.raises(LookupError):
        found.path()
    for day in range(1, 7):
        rows = spark.range(day).selectExpr("id AS n", "1 AS chunk_id")
        rows.write.mode("overwrite").partitionBy("chunk_id").parquet(work)
        assert found.publish(work) == day
    assert found.versions() == [4, 5, 6] and found.read(schema).count() == 6
    assert len([n for n in os.listdir(tmp_path / "published") if n.startswith("data-")]) == 3
    versions._WRITTEN_HERE.clear()  # as in a later process, which deletes nothing that it has not written
    found.make_current(4)
    assert found.read(schema).count() == 4 and found.read(schema, 6).count() == 6
    assert found.publish(work) == 7 and found.current() == 7 and found.versions() == [5, 6, 7]
    assert len(found.leftovers()) == 1
    with pytest.raises(LookupError):
        found.make_current(4)


def test_day_without_records_publishes_an_empty_dataset(spark, tmp_path):
    # Made-up extract files that hold a header only.
    os.makedirs(tmp_path / "land" / "raw")
    for name in ("a.csv", "b.csv"):
        (tmp_path / "land" / "raw" / name).write_text("id,name\n")
    published = str(tmp_path / "published")
    result = run_daily(spark, str(tmp_path / "land"), str(tmp_path / "work"), published, COLUMNS, k=5, seed=42)
    found = spark.read.parquet(Publications(spark, published).path())
    assert found.columns == COLUMNS and found.count() == 0
    assert [w for _, w, *_ in result.plan] == [93, 54, 31, 59, 11]
    assert all(r.skipped for r in result.manifest(spark, "chunk").collect())


def test_header_only_files_give_empty_datasets(spark, tmp_path):
    # Made-up extract files: with and without records, badly quoted, and without a header.
    texts = {"d/a.csv": '\ufeffid,"first\nname",id\r\n\r\n', "b.csv": "id\n1\n", "c.csv": "", "e.csv": '"id\n', "f.csv": "x"}
    for name, text in texts.items():
        (tmp_path / "land" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "land" / name).write_bytes(text.encode())
    out = str(tmp_path / "out")
    spark.range(3).write.parquet(f"{out}/d/a.csv/chunk_id=1")  # earlier output
    found = split_header_only_files(spark, str(tmp_path / "land"), out, [3, 1]).collect()
    assert sorted(map(tuple, found)) == [(p, i, 0, 0, True) for p in ("d/a.csv", "f.csv") for i in (1, 2)]
    empty = spark.read.parquet(f"{out}/d/a.csv")
    assert empty.dtypes == [("id", "string"), ("first\nname", "string")] and empty.count() == 0
    assert spark.read.parquet(f"{out}/f.csv").columns == ["x"] and not os.path.exists(f"{out}/b.csv")
