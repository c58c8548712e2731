"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from collections.abc import Iterable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file rather than a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the recursive size of a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def ensure_replaceable(spark: SparkSession, path: str, *allowed_patterns: str) -> None:
    """Raise if ``path`` is a file or has non-hidden entries not matching ``allowed_patterns``.

    Spark's overwrite mode clears the whole directory, so a mistyped output path could destroy data.
    """
    fs, visible_glob = _resolve(spark, f"{path}/[!._]*")
    _, allowed_glob = _resolve(spark, f"{path}/{{{','.join(allowed_patterns)}}}")
    n_unexpected = len(fs.globStatus(visible_glob) or []) - len(
        fs.globStatus(allowed_glob) or []
    )
    if n_unexpected or is_file(spark, path):
        raise FileExistsError(
            f"{path} is not an earlier output of this kind; choose another path"
        )


def concatenate_files(
    spark: SparkSession,
    part_paths: Iterable[str],
    target: str,
    header: str = "",
    footer: str = "",
) -> None:
    """Overwrite ``target`` with ``header``, the streamed part files and ``footer``."""
    fs, hadoop_path = _resolve(spark, target)
    if fs.isDirectory(hadoop_path):
        raise IsADirectoryError(f"{target} is a folder; give the path of a file")
    with closing(fs.create(hadoop_path)) as out_stream:
        out_stream.write(header.encode())
        for part_fs, part_path in (_resolve(spark, path) for path in part_paths):
            with closing(part_fs.open(part_path)) as in_stream:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    in_stream, out_stream, 1 << 16
                )
        out_stream.write(footer.encode())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in this run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted on application exit."""
    path = f"{parent}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
