import os

from chunkwise import cli


def test_split_parquet_command(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    code = cli.main([
        "split-parquet", "--table", os.path.join(sf001, "orders.parquet"), "--order-by", "o_orderkey",
        "--out", out, "--work", str(tmp_path / "work"), "--weights", "1,1,2",
    ])
    assert code == 0
    counts = dict(spark.read.parquet(out).groupBy("chunk_id").count().collect())
    assert counts == {1: 375, 2: 375, 3: 750}


def test_users_command(spark, tmp_path):
    out = str(tmp_path / "users")
    assert cli.main(["users", "--rows", "1000", "--seed", "7", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1000


def test_csv_chunks_command_infers_columns(spark, tmp_path):
    import os as _os

    # Made-up extract files for the test.
    raw = tmp_path / "raw"
    _os.makedirs(raw / "d")
    (raw / "d" / "a.csv").write_text("id,name\n1,ann\n2,bo\n")
    (raw / "d" / "b.csv").write_text("name,id,extra\ncy,3,x\n")
    out = str(tmp_path / "out")
    assert cli.main(["csv-chunks", "--raw", str(raw), "--out", out, "--work", str(tmp_path / "w"), "--weights", "1,2"]) == 0
    rows = sorted(tuple(r) for r in spark.read.parquet(out).select("id", "name", "extra", "chunk_id").collect())
    assert rows == [("1", "ann", None, 1), ("2", "bo", None, 2), ("3", "cy", "x", 2)]


def test_csv_file_command(spark, tmp_path):
    source, out = tmp_path / "in.csv", str(tmp_path / "out")
    source.write_text('id,note\n1,"a\nb"\n2,c\n')  # made up for the test
    command = ["csv-file", "--file", str(source), "--out", out, "--work", str(tmp_path / "w"), "--k", "2"]
    assert cli.main(command) == cli.main(command) == 0
    assert {(r.id, r.note) for r in spark.read.parquet(out).collect()} == {("1", "a\nb"), ("2", "c")}
