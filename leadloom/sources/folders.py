"""Read all files under a folder into a DataFrame, including those Spark's readers silently skip.

Tasks traverse the tree breadth-first and list each folder once. The listing stays in a DataFrame,
whose file sizes set the number of read partitions, so neither paths nor contents reach the driver.

Tasks access the filesystem through Arrow. If they cannot, Spark's reader loads the contents, and
one multithreaded recursive listing on the driver identifies the files it skipped.
"""

import posixpath
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.sinks.files import Folder
from leadloom.workspace import materialize

TASK_LISTING_SETTING = "spark.leadloom.taskListingSchemes"
DEFAULT_TASK_LISTING_SCHEMES = "file,hdfs,s3,s3a,gs,abfs,abfss"

# Target input size per task, and the estimated cost of opening a file, both in bytes.
BYTES_PER_TASK = 32 << 20
_FILE_OPEN_COST_BYTES = 64 << 10
_LISTING_TASKS_PER_CORE = 4

# Matches a path through its first hidden segment: one starting with `_` or `.`, or a partial copy.
_HIDDEN_PATH_PREFIX_PATTERN = r"(?s)\A(?:.*?/)??(?:[_.][^/]*|[^/]*\._COPYING_)(?=/|\z)"
# Hadoop's checksum sidecars for local files are metadata and are not listed as separate files.
_CHECKSUM_FILE_PATTERN = r"(\A|/)\.[^/]*\.crc\z"


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `(file_path, file_bytes, modified_at)` for one file or every file under a folder.

    Paths are relative. A hidden file or folder yields one row with null `file_bytes`.
    `modified_at` is null for hidden entries and empty files.
    """
    folder = Folder(spark, path)
    if not folder.has(""):
        raise FileNotFoundError(f"There is no file or folder {path}.")
    uri = _uri_for_tasks(spark, folder)
    listing_df = list_files(spark, uri) if uri else None
    return (
        _read_with_spark(spark, folder)
        if listing_df is None
        else _read_in_tasks(listing_df, uri)
    )


def list_files(spark: SparkSession, uri: str) -> DataFrame | None:
    """List files as `(location, file_path, size, modified_ms, is_hidden)`.

    Return None if tasks cannot open `uri`.
    """
    schema = (
        "location string, file_path string, kind string, size long, modified_ms long"
    )
    entry_type = pa.struct(
        dict.fromkeys(["location", "file_path", "kind"], pa.string())
        | dict.fromkeys(["size", "modified_ms"], pa.int64())
    )

    def to_record_batch(infos: list, parent: str) -> pa.RecordBatch:
        rows = [
            (
                (
                    i.path,
                    posixpath.join(parent, i.base_name),
                    i.type.name,
                    i.size,
                    i.mtime_ns // 10**6,
                )
                if i.is_file
                else (
                    i.path,
                    posixpath.join(parent, i.base_name),
                    i.type.name,
                    None,
                    None,
                )
            )
            for i in infos
        ]
        return pa.RecordBatch.from_struct_array(pa.array(rows, entry_type))

    def list_root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            try:
                fs, location = FileSystem.from_uri(uri)
                root = fs.get_file_info(location)
                infos = (
                    [root] if root.is_file else fs.get_file_info(FileSelector(location))
                )
                yield to_record_batch(infos, "")
            except (OSError, pa.ArrowException):
                yield pa.RecordBatch.from_struct_array(
                    pa.array([{"kind": None}], entry_type)
                )

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(uri)
        for folder in (row for batch in batches for row in batch.to_pylist()):
            infos = fs.get_file_info(
                FileSelector(folder["location"], allow_not_found=True)
            )
            yield to_record_batch(infos, folder["file_path"])

    is_hidden = F.col("file_path").rlike(_HIDDEN_PATH_PREFIX_PATTERN)
    is_visible_dir = (F.col("kind") == FileType.Directory.name) & ~is_hidden
    max_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    levels = [
        materialize(spark.range(1, numPartitions=1).mapInArrow(list_root, schema))
    ]
    if not levels[0].where("kind IS NULL").isEmpty():
        return None
    while num_folders := levels[-1].where(is_visible_dir).count():
        folders_df = (
            levels[-1]
            .where(is_visible_dir)
            .repartition(min(num_folders, max_tasks), "location")
        )
        levels.append(materialize(folders_df.mapInArrow(list_folders, schema)))
    files_df = reduce(DataFrame.union, levels).where(
        ~is_visible_dir & ~F.col("file_path").rlike(_CHECKSUM_FILE_PATTERN)
    )
    return files_df.drop("kind").withColumn("is_hidden", is_hidden)


def _uri_for_tasks(spark: SparkSession, folder: Folder) -> str | None:
    scheme, authority = folder.storage()
    if scheme not in spark.conf.get(
        TASK_LISTING_SETTING, DEFAULT_TASK_LISTING_SCHEMES
    ).split(","):
        return None
    return f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(folder.absolute_path())}"


def _read_in_tasks(listing_df: DataFrame, uri: str) -> DataFrame:
    """Read file contents in a UDF, so no file is opened if `file_bytes` is pruned."""

    @F.arrow_udf("binary")
    def read_contents(locations: pa.Array) -> pa.Array:
        fs, _ = FileSystem.from_uri(uri)

        def read_bytes(location: str) -> bytes | None:
            try:
                with fs.open_input_stream(location, compression=None) as stream:
                    return stream.read()
            except FileNotFoundError:
                return None

        return pa.array(
            [path and read_bytes(path) for path in locations.to_pylist()], pa.binary()
        )

    cost_bytes = (
        listing_df.selectExpr(
            f"sum(coalesce(size, 0) + {_FILE_OPEN_COST_BYTES})"
        ).first()[0]
        or 0
    )
    return listing_df.repartition(cost_bytes // BYTES_PER_TASK + 1, "location").select(
        "file_path",
        read_contents(F.expr("if(size >= 0 AND NOT is_hidden, location, NULL)")).alias(
            "file_bytes"
        ),
        F.expr(
            "if(size > 0 AND NOT is_hidden, timestamp_millis(modified_ms), NULL) modified_at"
        ),
    )


def _read_with_spark(spark: SparkSession, folder: Folder) -> DataFrame:
    root = (
        posixpath.dirname(folder.absolute_path())
        if folder.is_file()
        else folder.absolute_path()
    )
    files_df = spark.read.load(folder.path, "binaryFile", recursiveFileLookup=True)
    loaded_df = files_df.select(
        _relative_path("path", root), "content", "modificationTime"
    )
    listing_df = spark.createDataFrame(
        pa.table({"uri": pa.array(folder.file_uris(), pa.string())})
    )
    skipped_df = listing_df.select(_relative_path("uri", root)).join(
        loaded_df, "file_path", "left_anti"
    )
    hidden_prefix = F.nullif(
        F.regexp_extract("file_path", _HIDDEN_PATH_PREFIX_PATTERN, 0), F.lit("")
    )
    placeholders_df = skipped_df.select(
        F.coalesce(hidden_prefix, "file_path"),
        F.when(hidden_prefix.isNull(), b""),
        F.lit(None),
    )
    return loaded_df.union(placeholders_df.distinct()).toDF(
        "file_path", "file_bytes", "modified_at"
    )


def _relative_path(uri: str, root: str) -> Column:
    path = F.regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", "")
    return F.substr(path, F.lit(len(root.rstrip("/")) + 2)).alias("file_path")
