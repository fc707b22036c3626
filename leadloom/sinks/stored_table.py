"""Incrementally loaded Parquet tables backed by a commit log.

Each load writes its rows to a new folder, then records it in a small, numbered commit file. Readers
see only committed data, so a failure at any point leaves the previous table state readable. Loads
are idempotent: one that was already applied is skipped. A table supports one writer at a time.

Compaction is tiered: every `FAN_IN`-th commit compacts the loads since the last compaction, every
`FAN_IN`-th compaction merges those, and so on. A compacted commit supersedes the commits it covers.
The number of commits and folders read, and of rewrites per row, therefore grows logarithmically.
"""

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom.operators.key_filter import KeyFilter
from leadloom.session import run_concurrently
from leadloom.sinks.exports import empty_dataframe
from leadloom.sinks.files import Folder

FAN_IN = 16
# Up to this many partitions, writing one file per task per partition is cheaper than a shuffle.
FEW_PARTITIONS = 16


def id_stripe_partition(
    id_column: str, width: int = 1 << 22, num_stripes: int = 1024
) -> Column:
    """Assign ranges of consecutive ids round-robin to a bounded number of partitions.

    Ids increase over time, so a load of recent rows touches only a few partitions.
    """
    return F.expr(f"pmod({id_column} div {width}, {num_stripes})")


def latest_versions(rows: DataFrame, keys: Collection[str], version: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `version`."""
    latest_cols = [
        F.max_by(name, version).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*latest_cols).select(*rows.columns)


class StoredTable:
    """A table at `path`, partitioned by a non-null, low-cardinality integer or date expression.

    With `combine`, appends are merge-on-read upserts whose cost depends only on the changed rows.
    `combine` reduces rows by key and must give the same result if any subset is reduced first.
    Each load must already be reduced; multiple loads are merged on read or during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_expr: Column | None = None,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition = (F.lit(0) if partition_expr is None else partition_expr).cast(
            "string"
        )
        self._combine = combine
        self._known_commits: dict[int, dict] = {}

    def loads(self) -> list[str]:
        """Return the ids of the applied loads, in commit order."""
        return [load_id for commit in self._commits() for load_id in commit["loads"]]

    def folders(self) -> dict[str, list[str]]:
        """Return the active folders for each partition. All other folders hold superseded rows."""
        return _current_folders(self._commits())

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the partitions of `rows`, bounded by the number of stripes, weeks or months."""
        return {row[0] for row in rows.select(self._partition).distinct().collect()}

    def read(
        self, partitions: Collection[str] | None = None, keys: KeyFilter | None = None
    ) -> DataFrame:
        """Read current rows from all or some partitions. Rows not matching `keys` may be pruned."""
        folders = self.folders()
        folder_groups = [
            folders.get(name, [])
            for name in (folders if partitions is None else partitions)
        ]
        rows = self._scan(
            [folder for group in folder_groups for folder in group], self._schema()
        )
        rows = keys.filter_input(rows) if keys else rows
        return (
            self._combine(rows)
            if any(len(group) > 1 for group in folder_groups)
            else rows
        )

    def last_written(self) -> DataFrame:
        """Read the rows written by the latest load."""
        schema = self._schema()
        return self._scan(self._commits()[-1]["own"], schema)

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Append `rows`, unless `load_id` has already been applied."""
        self.replace(rows, load_id, partitions=())

    def replace(
        self, rows: DataFrame, load_id: str, partitions: Collection[str]
    ) -> None:
        """Replace `partitions` with `rows`, unless `load_id` has already been applied."""
        self.prepare(rows, load_id, partitions)()

    def prepare(
        self,
        rows: DataFrame,
        load_id: str,
        replaced_partitions: Collection[str] = (),
        rebalance: bool = True,
    ) -> Callable[[], None]:
        """Stage `rows` and return a commit callback. Both are no-ops if `load_id` was applied.

        With `rebalance=False` there is no shuffle, and each task writes one file per partition.
        """
        applied_loads = self.loads()
        if load_id in applied_loads:
            return lambda: None
        written_folders = self._write(rows, rebalance)
        commit_number = len(applied_loads) + 1
        commit = {
            "loads": [load_id],
            "own": list(written_folders.values()),
            "written": written_folders,
            "replaced": sorted(replaced_partitions),
            "schema": rows.schema.jsonValue(),
        }
        commit_file = _commit_path(commit_number)
        return lambda: self._folder.write_json(
            commit_file, self._compacted(commit, commit_number)
        )

    def footprint(self, changes: DataFrame, key: str) -> tuple[set[str], KeyFilter]:
        """Return the partitions and a `key` filter for the stored rows `changes` may affect."""
        partitions, key_filter = run_concurrently(
            self._spark,
            lambda: self.partitions_of(changes),
            lambda: KeyFilter(changes, key),
        )
        return partitions, key_filter

    def _compacted(self, commit: dict, commit_number: int) -> dict:
        """Return `commit`, merged with earlier commits if `commit_number` triggers a compaction."""
        span = 1
        prior_commits = self._commits()
        merged_commits = [commit]
        while commit_number % (span * FAN_IN) == 0:
            span *= FAN_IN
        while sum(len(entry["loads"]) for entry in merged_commits) < span:
            merged_commits.insert(0, prior_commits.pop())
        folders = _current_folders(merged_commits)
        written_folders = {
            name: group[0] for name, group in folders.items() if len(group) == 1
        }
        if to_compact := [
            folder for group in folders.values() if len(group) > 1 for folder in group
        ]:
            written_folders |= self._write(
                self._combine(self._scan(to_compact, commit["schema"]))
            )
        return commit | {
            "loads": [
                load_id for entry in merged_commits for load_id in entry["loads"]
            ],
            "written": written_folders,
            "replaced": sorted(
                {name for entry in merged_commits for name in entry["replaced"]}
            ),
        }

    def _write(self, rows: DataFrame, rebalance: bool = True) -> dict[str, str]:
        """Write `rows` to a new folder, and return the subfolder of each partition."""
        folder = f"data/{uuid.uuid4().hex}"
        output_df = rows.withColumn("part", self._partition)
        if rebalance:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            output_df = output_df.hint("rebalance", "part")
        output_df.write.partitionBy("part").parquet(self._folder / folder)
        subfolders = [
            name for name in self._folder.names(folder) if name.startswith("part=")
        ]
        return {name.removeprefix("part="): f"{folder}/{name}" for name in subfolders}

    def _schema(self) -> dict:
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(
                f"Nothing has been loaded into {self._folder.path} yet."
            )
        return commits[-1]["schema"]

    def _scan(self, folders: list[str], schema_json: dict) -> DataFrame:
        schema = StructType.fromJson(schema_json).toNullable()
        if not folders:
            return empty_dataframe(self._spark, schema)
        paths = [self._folder / folder for folder in folders]
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _commits(self) -> list[dict]:
        """Return the commits not superseded by compaction, oldest first."""
        cached_commits = self._known_commits
        active_commits = {}
        commit_number = max(cached_commits, default=0)
        step = 1
        while step:
            if self._folder.has(_commit_path(commit_number + step)):
                commit_number = commit_number + step
                step = 2 * step
            else:
                step //= 2
        while commit_number:
            active_commits[commit_number] = cached_commits.get(
                commit_number
            ) or self._folder.read_json(_commit_path(commit_number))
            commit_number -= len(active_commits[commit_number]["loads"])
        self._known_commits = active_commits
        return list(reversed(active_commits.values()))


def _current_folders(commits: list[dict]) -> dict[str, list[str]]:
    active_folders: dict[str, list[str]] = {}
    for commit in commits:
        for partition in commit["replaced"]:
            active_folders.pop(partition, None)
        for partition, folder in commit["written"].items():
            active_folders.setdefault(partition, []).append(folder)
    return active_folders


def _commit_path(commit_number: int) -> str:
    return f"commits/{commit_number:010d}.json"
