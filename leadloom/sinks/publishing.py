"""Publish output folders atomically on any storage system.

A result is committed by its manifest, which is written last and records the file count and total
size. On file systems with atomic renames, output is written to a staging folder and then renamed,
so the final path appears only when complete. Object stores rename by copying each file, so output
is written in place instead. After a failure, retries write to `<name>.2`, `<name>.3` and so on, and
readers resolve `<name>` to the completed attempt. Nothing is ever copied, overwritten or deleted.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, takewhile
from typing import Any

from pyspark.sql import SparkSession

from leadloom.sinks.files import Folder

MANIFEST = "_MANIFEST.json"
_RUN = "_RUN.json"
ATOMIC_RENAME_SETTING = "spark.leadloom.atomicRenameSchemes"
DEFAULT_ATOMIC_RENAME_SCHEMES = "file,hdfs,webhdfs,swebhdfs"


class IncompleteExportError(FileNotFoundError):
    """Raised when an export was never completed or no longer matches what was written."""


@dataclass(frozen=True)
class PublishedResult:
    """A committed folder, its writer's metadata (`contents`), and whether it has grown since."""

    path: str
    contents: Any
    has_grown: bool = False


def publish(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], Any]
) -> PublishedResult:
    """Call `write` with a new folder path and publish the output as `<folder>/<name>`.

    The return value of `write` is stored in the manifest and must be JSON-serializable.
    Existing results are never modified.
    """
    parent = Folder(spark, folder)
    atomic_schemes = spark.conf.get(
        ATOMIC_RENAME_SETTING, DEFAULT_ATOMIC_RENAME_SCHEMES
    ).split(",")
    has_atomic_rename = parent.storage()[0] in atomic_schemes

    def require_unused() -> None:
        if (
            parent.has(name) and not parent.has(_claim_path(name))
        ) or _find_completed_attempt(parent, name):
            raise FileExistsError(
                f"{parent / name} exists already; use another run time."
            )

    require_unused()
    attempt = next(
        candidate
        for candidate in _iter_attempt_names(name)
        if not parent.has(_claim_path(candidate))
    )
    if not has_atomic_rename:
        parent.write_json(
            _claim_path(attempt), {"application": spark.sparkContext.applicationId}
        )
    output_name = f"_drafts/{uuid.uuid4().hex}" if has_atomic_rename else attempt
    contents = write(parent / output_name)
    output_folder = Folder(spark, parent / output_name)
    file_count, size = output_folder.usage() if parent.has(output_name) else (0, 0)
    require_unused()
    output_folder.write_json(
        MANIFEST, {"files": file_count, "bytes": size, "contents": contents}
    )
    if has_atomic_rename:
        parent.rename(output_name, attempt)
    return PublishedResult(parent / attempt, contents)


def publish_once(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], Any]
) -> PublishedResult:
    """Publish idempotently, reusing the result if an earlier run completed it."""
    if _find_completed_attempt(Folder(spark, folder), name):
        return open_published(spark, f"{folder}/{name}")
    return publish(spark, folder, name, write)


def open_published(spark: SparkSession, path: str) -> PublishedResult:
    """Open the result published as `path`, raising an error if it is incomplete or missing data."""
    parent_path, name = posixpath.split(str(path).rstrip("/"))
    parent = Folder(spark, parent_path or ".")
    attempt = _find_completed_attempt(parent, name)
    if attempt is None:
        raise IncompleteExportError(
            f"{path} is no complete export: it has no {MANIFEST}."
        )
    folder = Folder(spark, parent / attempt)
    manifest, (file_count, size) = folder.read_json(MANIFEST), folder.usage()
    manifest_size = Folder(spark, folder / MANIFEST).size()
    if file_count - 1 < manifest["files"] or size - manifest_size < manifest["bytes"]:
        raise IncompleteExportError(
            f"{folder.path} lacks files or bytes that its manifest counts."
        )
    return PublishedResult(
        folder.path, manifest["contents"], size - manifest_size > manifest["bytes"]
    )


def require_same_run(
    spark: SparkSession, folder: str, run_metadata: dict[str, Any]
) -> None:
    """Save `run_metadata` in `folder` on the first run; raise if it differs when resuming."""
    run_folder = Folder(spark, folder)
    if not run_folder.has(_RUN):
        run_folder.write_json(_RUN, run_metadata)
    saved_metadata = run_folder.read_json(_RUN)
    changed_keys = [
        key
        for key in saved_metadata | run_metadata
        if saved_metadata.get(key) != run_metadata.get(key)
    ]
    if changed_keys:
        raise FileExistsError(
            f"{folder} holds a run that differs in: {', '.join(changed_keys)}."
        )


def _iter_attempt_names(name: str) -> Iterator[str]:
    return (name if number == 1 else f"{name}.{number}" for number in count(1))


def _claim_path(attempt: str) -> str:
    return f"_drafts/{attempt}.claim"


def _find_completed_attempt(parent: Folder, name: str) -> str | None:
    started_attempts = takewhile(
        lambda attempt: parent.has(attempt) or parent.has(_claim_path(attempt)),
        _iter_attempt_names(name),
    )
    return next(
        (
            attempt
            for attempt in started_attempts
            if parent.has(f"{attempt}/{MANIFEST}")
        ),
        None,
    )
