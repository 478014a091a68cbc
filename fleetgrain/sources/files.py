"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import posixpath
import re
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def join(base_dir: str, *parts: str) -> str:
    """Join path components onto a base path or URI."""
    return posixpath.join(str(base_dir), *parts)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Use the raw local file system to avoid writing checksum sidecar files.
    return (
        fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    ), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is not a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def find_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``base_dir``."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, join(escape_glob(base_dir), pattern)
    )
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Fetch all paths as one string, "{scheme:a,scheme:b}", since thousands of Py4J calls would take seconds.
    apache = spark._jvm.org.apache
    listing = apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    paths = listing[1:-1].split(f",{fs.getUri().getScheme()}:")
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_whole(
    spark: SparkSession, path: str, text: str, part_files: Iterable[str] = ()
) -> None:
    """Atomically write ``text`` followed by the contents of ``part_files``, so readers never see a partial file."""
    parent_dir, name = posixpath.split(str(path))
    fs, temp_path = _get_filesystem_and_path(
        spark, join(parent_dir, f".{name}.{uuid.uuid4().hex}.draft")
    )
    with closing(fs.create(temp_path)) as stream:
        stream.write(bytearray(text.encode()))
        for part_file in part_files:
            part_fs, part_path = _get_filesystem_and_path(spark, part_file)
            with closing(part_fs.open(part_path)) as source:
                source.transferTo(stream)
    _, target_path = _get_filesystem_and_path(spark, path)
    if fs.exists(target_path) and fs.getUri().getScheme() != "file":
        # On non-local file systems, renaming over an existing file requires FileContext.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, target_path, options
        )
    elif not fs.rename(temp_path, target_path):
        raise OSError(f"could not put {path} in place")


class TempDirectory:
    """A uniquely named directory under ``parent_dir``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        self.path = join(parent_dir, f"fleetgrain-{uuid.uuid4().hex}")
        self._located = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._located.getFileSystem(spark._jsc.hadoopConfiguration())
        self._system.mkdirs(self._located)
        self._system.deleteOnExit(self._located)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._located, True)
        self._system.cancelDeleteOnExit(self._located)
