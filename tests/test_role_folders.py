"""Tests for CSV exports partitioned by role."""

import gzip

from pyspark.sql import DataFrameWriter

from tests.support import list_data_files, create_df, session_with_conf
from veilhouse.sources.exports import write_role_folders

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
ROWS = [
    (role, f'line "{n}",\nof text') for n in range(500) for role in ("legal", "support")
]
SCHEMA = "role_name string, text string"


def test_compressed_export_is_smaller_with_same_content(spark, tmp_path):
    df = create_df(spark, ROWS, SCHEMA).coalesce(1)
    write_role_folders(df, str(tmp_path), compressed=True)
    gzipped = {
        path.parent.name: path.read_bytes()
        for path in list_data_files(tmp_path, "csv.gz")
    }
    write_role_folders(df, str(tmp_path))
    plain = {
        path.parent.name: path.read_bytes() for path in list_data_files(tmp_path, "*")
    }

    assert sorted(plain) == ["role_name=legal", "role_name=support"]
    assert {
        role: gzip.decompress(content) for role, content in gzipped.items()
    } == plain
    assert all(len(gzipped[role]) < len(plain[role]) / 2 for role in plain)


def test_export_enables_concurrent_writers_and_restores_conf(
    spark, tmp_path, monkeypatch
):
    session = session_with_conf(spark, {MAX_WRITERS_KEY: "0"})
    writer_limits = []
    original_csv = DataFrameWriter.csv

    def spy_csv(writer, path):
        writer_limits.append(session.conf.get(MAX_WRITERS_KEY))
        original_csv(writer, path)

    monkeypatch.setattr(DataFrameWriter, "csv", spy_csv)
    write_role_folders(create_df(session, ROWS, SCHEMA), str(tmp_path))
    assert (writer_limits, session.conf.get(MAX_WRITERS_KEY)) == (["32"], "0")
