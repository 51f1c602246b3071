"""What each stage of the corpus pipeline keeps, with extra columns, nulls and empty tables."""

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, _key string"
WORDS = "rain falls on the old town while people walk home slowly along a quiet river bank".split()


def prose(i):
    """Sentences made up for the test, different for every number."""
    turned = WORDS[i % 16 :] + WORDS[: i % 16]
    return " ".join(f"{w.capitalize()} {i} {' '.join(turned[j:] + turned[:j])}." for j, w in enumerate(turned[:8]))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    good = [(i, prose(i)) for i in range(120)]
    bad = [(i, f"$$$ BUY NOW {i} !!! $$$ " * 20) for i in range(200, 320)]
    rows = [(i, text, "en", None, len(text), 0.5, "x") for i, text in good + bad]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i, _ in good + bad]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_what_they_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.keep_good_documents(spark, docs, tables)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(120))

    copies = [(500, prose(1), None, None, None, None, None), (501, prose(1), "en", "a", 3, 1.0, "y"), (502, prose(2) + " End.", None, None, None, None, None),
              (503, None, None, None, None, None, None), (504, "", None, None, None, None, None)]
    table = spark.createDataFrame(copies, SCHEMA)
    distinct = corpus_pipeline.keep_distinct_texts(spark, table, tables)
    assert sorted(map(tuple, distinct.collect())) == [copies[1], copies[2], copies[4]]


def test_empty_documents_give_no_windows(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
