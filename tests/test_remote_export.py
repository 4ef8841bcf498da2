"""Tests for single-file exports to a file system where tasks cannot write to the same file."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import list_data_files, plans_written
from veilhouse.sources import files
from veilhouse.sources.exports import write_csv_file


class FakeHdfs:
    """Local file system wrapper that emulates HDFS metadata and file concatenation."""

    joins = True
    is_encrypted = False

    def __init__(self, local_fs):
        self.local = local_fs

    def __getattr__(self, name):
        return getattr(self.local, name)

    def getUri(self):
        return SimpleNamespace(getScheme=lambda: "hdfs")

    def hasPathCapability(self, path, capability):
        return self.joins and capability == "fs.capability.paths.concat"

    def getFileStatus(self, path):
        status = self.local.getFileStatus(path)
        return SimpleNamespace(
            getLen=status.getLen, isEncrypted=lambda: self.is_encrypted
        )

    def concat(self, target, sources):
        assert self.joins and not self.is_encrypted
        dest, *parts = (Path(path.toUri().getPath()) for path in (target, *sources))
        with dest.open("ab") as output:
            for part in parts:
                assert (
                    part != dest and part.parent == dest.parent and part.stat().st_size
                )
                output.write(part.read_bytes())
                part.unlink()


@pytest.fixture(autouse=True)
def remote(monkeypatch):
    original_locate = files.locate

    def fake_locate(spark, path):
        fs, hadoop_path = original_locate(spark, path)
        return FakeHdfs(fs), hadoop_path

    monkeypatch.setattr(files, "locate", fake_locate)


def export_uses_single_partition(spark, output_dir: Path, n_rows: int) -> bool:
    df = spark.range(-3000, n_rows, numPartitions=6).where("id >= 0")
    with plans_written("text") as plans:
        write_csv_file(df, str(output_dir))

    (part,) = list_data_files(output_dir, "*")
    header, *lines = part.read_text().splitlines()
    assert (header, sorted(map(int, lines))) == ("id", list(range(n_rows)))
    assert {path.name for path in output_dir.glob("[!.]*")} == {part.name, "_SUCCESS"}
    return any("SinglePartition" in plan for plan in plans)


@pytest.mark.parametrize("n_rows", [0, 3000])
def test_export_writes_in_parallel_when_concat_is_supported(spark, tmp_path, n_rows):
    assert not export_uses_single_partition(spark, tmp_path / "new" / "out", n_rows)


@pytest.mark.parametrize(("trait", "value"), [("joins", False), ("is_encrypted", True)])
def test_export_uses_single_partition_without_concat(
    spark, tmp_path, monkeypatch, trait, value
):
    monkeypatch.setattr(FakeHdfs, trait, value)
    assert export_uses_single_partition(spark, tmp_path / "new" / "out", 3000)


def test_incomplete_concat_raises_and_leaves_no_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(FakeHdfs, "concat", lambda *_: None)
    with pytest.raises(OSError, match="joined"):
        write_csv_file(spark.range(10, numPartitions=2), str(tmp_path))
    assert not list(tmp_path.iterdir())
