import os

import pyarrow.parquet as pq
import pytest

from chunkwise.jobs import documents as D

from helpers import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_text_occurrence_and_roundtrip_match_sql(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    assert_same_rows(D.first_text_occurrence(spark, d), duck(d, D.FIRST_TEXT_OCCURRENCE_SQL, ["documents"]))
    assert_same_rows(D.csv_roundtrip(spark, d), duck(d, D.CSV_MULTILINE_ROUNDTRIP_SQL, ["documents"]))
    assert_same_rows(D.write_with_codec(spark, d, "zstd"), duck(d, D.PARQUET_CODEC_SQL, ["service_requests"]))


@pytest.mark.parametrize("codec, name", [("none", "UNCOMPRESSED"), ("snappy", "SNAPPY"), ("gzip", "GZIP"), ("zstd", "ZSTD"), ("lz4", "LZ4")])
def test_parquet_codec(spark, sf001, tmp_path, codec, name):
    out = str(tmp_path / codec)
    back = D.write_with_codec(spark, sf001, codec, out)
    src = spark.read.parquet(os.path.join(sf001, "service_requests.parquet"))
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    codecs = {pq.ParquetFile(os.path.join(out, f)).metadata.row_group(0).column(0).compression for f in files}
    assert codecs == {name}
