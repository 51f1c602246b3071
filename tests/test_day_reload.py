import datetime
import os

import pytest

from chunkwise.plans import day_reload
from chunkwise.plans.day_reload import read_days, reload_days

COLUMNS = ["id", "name"]
FIRST, SECOND = datetime.date(2024, 1, 1), datetime.date(2024, 1, 2)


def land(root, rel, text):
    # Made-up extract files for the test.
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


@pytest.fixture()
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("raw", "out", "state")]


def rows(spark, out):
    return sorted(tuple(r) for r in read_days(spark, out, COLUMNS).collect())


def test_only_days_with_new_files_are_rebuilt(spark, folders):
    raw, out, _ = folders
    land(raw, "in/2024/01/01/a.csv", "id,name\n1,ann\n1,ann\n2,\n")
    land(raw, "in/2024/01/02/b.csv", "name,id\nann,1\n")
    land(raw, "in/undated/c.csv", "id,name\n9,x\n")
    land(raw, "in/2024/13/01/d.csv", "id,name\n9,x\n")  # no such month
    assert reload_days(spark, *folders, COLUMNS) == [FIRST, SECOND]
    untouched = os.listdir(f"{out}/extract_day=2024-01-02")
    land(raw, "in/2024/01/01/a_resent.csv", "id,name\n1,ann\n2,\n")
    land(raw, "late/2024/01/01/e.csv", 'id,name\n3,"c\nc"\n')
    assert reload_days(spark, *folders, COLUMNS) == [FIRST]
    assert os.listdir(f"{out}/extract_day=2024-01-02") == untouched
    assert reload_days(spark, *folders, COLUMNS) == []
    found = {tuple(r) for r in read_days(spark, out, COLUMNS).collect()}
    assert found == {("1", "ann", FIRST), ("2", None, FIRST), ("3", "c\nc", FIRST), ("1", "ann", SECOND)}
    assert read_days(spark, out, COLUMNS).count() == 4


def test_failed_run_keeps_rows_and_is_repeated(spark, folders, monkeypatch):
    raw, out, _ = folders
    land(raw, "2024/01/01/a.csv", "id,name\n1,ann\n")
    reload_days(spark, *folders, COLUMNS)
    land(raw, "2024/01/01/b.csv", "id,name\n2,bo\n")

    def failing(*args, **options):
        from pyspark.sql import functions as F

        return parse(*args, **options).withColumn("id", F.raise_error(F.lit("stopped by the test")).cast("string"))

    parse = day_reload.parse_folder
    with monkeypatch.context() as patched:
        patched.setattr(day_reload, "parse_folder", failing)
        with pytest.raises(Exception, match="stopped by the test"):
            reload_days(spark, *folders, COLUMNS)
    assert rows(spark, out) == [("1", "ann", FIRST)]
    assert reload_days(spark, *folders, COLUMNS) == [FIRST]
    assert rows(spark, out) == [("1", "ann", FIRST), ("2", "bo", FIRST)]


def test_day_left_without_records_is_emptied(spark, folders):
    raw, out, _ = folders
    land(raw, "2024/01/01/a.csv", "id,name\n1,ann\n")
    land(raw, "2024/01/02/b.csv", "id,name\n2,bo\n")
    reload_days(spark, *folders, COLUMNS)
    land(raw, "2024/01/01/a.csv", "id,name\n")
    os.utime(f"{raw}/2024/01/01/a.csv", (2e9, 2e9))  # a later delivery under the same name
    assert reload_days(spark, *folders, COLUMNS) == [FIRST]
    assert rows(spark, out) == [("2", "bo", SECOND)]
