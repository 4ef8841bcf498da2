"""File operations using the Hadoop FileSystem API (local, HDFS or object store)."""

import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

_CONCURRENT_RENAMES = 16
_PATH = "org.apache.hadoop.fs.Path"


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, _PATH)(path)


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _hadoop_path(spark, path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def resolve(spark: SparkSession, path: str):
    """Like `locate`, but resolve ``path``, or its nearest existing parent, through mount tables."""
    fs, hadoop_path = locate(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    while not (hadoop_path.isRoot() or fs.exists(hadoop_path)):
        hadoop_path = hadoop_path.getParent()
    return locate(spark, fs.resolvePath(hadoop_path).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = locate(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_folders_containing(spark: SparkSession, parent: str, name: str) -> set[str]:
    """Return the names of the folders in ``parent`` that contain an entry called ``name``."""
    escaped_parent = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", parent)
    fs, pattern = locate(spark, f"{escaped_parent}/*/{name}")
    return {
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    }


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a rule set."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small UTF-8 file. Raise if it already exists."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def concat(spark: SparkSession, target: str, sources: Sequence[str]) -> None:
    """Append ``sources`` to ``target`` with ``FileSystem.concat``. All must be in one folder."""
    fs, target_path = locate(spark, target)
    path_class = getattr(spark._jvm, _PATH)
    source_paths = spark.sparkContext._gateway.new_array(path_class, len(sources))
    for index, source in enumerate(sources):
        source_paths[index] = path_class(source)
    fs.concat(target_path, source_paths)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. An existing ``target`` is never overwritten."""
    move_all(spark, {source: target})


def move_all(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move each source to its target concurrently. All paths must be on the same file system."""
    if targets:
        fs, _ = locate(spark, next(iter(targets)))
        path_pairs = [
            [_hadoop_path(spark, path) for path in pair] for pair in targets.items()
        ]
        with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
            list(pool.map(lambda pair: _rename(fs, *pair), path_pairs))


def _rename(fs, source, target) -> None:
    if fs.exists(target):
        raise FileExistsError(target.toString())
    if not fs.rename(source, target):
        raise OSError(f"could not move {source.toString()} to {target.toString()}")


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any path is equal to or nested inside another."""
    folders = []
    for path in paths:
        fs, hadoop_path = locate(spark, path)
        folders.append(fs.makeQualified(hadoop_path).toString().rstrip("/") + "/")
    folders.sort()
    for outer, inner in zip(folders, folders[1:]):
        if inner.startswith(outer):
            raise ValueError(f"{inner} must lie outside {outer}")


def build_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Build a file stream reader that, unlike Spark's default, does not skip old files."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
