"""Hadoop file system operations that Spark's readers and writers do not provide."""

import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_LISTING_THREADS = 32


def input_files(df: DataFrame) -> Sequence[str]:
    """Return the input file URIs of `df` as a JVM array, without copying them to Python."""
    return df._jdf.inputFiles()


def fingerprint(df: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the input files of `df`.

    No data columns are read. All three values come from Spark's existing file index.
    """
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    files = df.select(metadata_cols).distinct()
    return files.selectExpr("hex(coalesce(bit_xor(xxhash64(*)), 0))").first()[0]


class Folder:
    """A folder on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(self / "").getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def absolute_path(self) -> str:
        """Return the absolute path, without the scheme or authority."""
        return self._files.makeQualified(self._new_path(self.path)).toUri().getPath()

    def storage(self) -> tuple[str, str]:
        """Return the file system's scheme and authority (host or bucket, if any)."""
        uri = self._files.getUri()
        return uri.getScheme(), uri.getAuthority() or ""

    def usage(self) -> tuple[int, int]:
        """Return the count and total size in bytes of all files at or below this path."""
        summary = self._files.getContentSummary(self._new_path(self.path))
        return summary.getFileCount(), summary.getLength()

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self.usage()[1]

    def has(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._files.exists(self._new_path(self / name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in `subfolder`, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        statuses = self._files.listStatus(self._new_path(self / subfolder))
        return sorted(status.getPath().getName() for status in statuses)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.getFileStatus(self._new_path(self.path)).isFile()

    def file_uris(self) -> list[str]:
        """List file URIs recursively, including hidden files. Folders are listed in parallel."""
        java = self._spark._jvm.java
        hadoop = self._spark._jvm.org.apache.hadoop
        new_array = self._spark._sc._gateway.new_array
        roots = new_array(self._new_path, 1)
        accept_all = hadoop.fs.GlobFilter("*")
        roots[0] = self._new_path(self.path)
        conf = hadoop.conf.Configuration(self._spark._jsc.hadoopConfiguration())
        conf.setInt(
            "mapreduce.input.fileinputformat.list-status.num-threads", _LISTING_THREADS
        )
        fetcher = hadoop.mapred.LocatedFileStatusFetcher(
            conf, roots, True, accept_all, True
        )

        def cast_array(values, element_type):
            typed_array = new_array(element_type, len(values))
            java.lang.System.arraycopy(values, 0, typed_array, 0, len(values))
            return typed_array

        statuses = hadoop.util.Lists.newArrayList(fetcher.getFileStatuses()).toArray()
        paths = hadoop.fs.FileUtil.stat2Paths(
            cast_array(statuses, hadoop.fs.FileStatus)
        )
        paths = java.util.Arrays.asList(cast_array(paths, java.lang.Object))
        # Transferring one string over Py4J is much faster than transferring one object per file.
        joined_paths = hadoop.util.StringUtils.join("\0", paths)
        return joined_paths.split("\0") if joined_paths else []

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising an error if the destination exists."""
        if self.has(new_name):
            raise FileExistsError(f"{self / new_name} exists already.")
        if not self._files.rename(
            self._new_path(self / name), self._new_path(self / new_name)
        ):
            raise OSError(f"Could not rename {self / name} to {new_name}.")

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._new_path(self / name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Write a new JSON file atomically."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._new_path(self / temp_name), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
