"""Deduplicate boilerplate lines across documents using an LSM-style index of line hashes.

A line's key is the line with leading and trailing ASCII whitespace trimmed and A-Z lowercased.
Only built-in Spark functions are used.
"""

import string
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.bucketed import default_buckets, read_bucketed, write_bucketed
from leadloom.llm.columns import WHITESPACE, Documents, bind_once, join_aggregate_salted
from leadloom.sinks.files import Folder
from leadloom.workspace import new_scratch_path

# Schema of a sorted run: the document count and maximum document id for each line hash.
_RUN = "line_hash binary, n_docs long, keeper long"


@dataclass(frozen=True)
class LineRules:
    """Minimum key length (in code points) and document count for a line to be boilerplate."""

    min_length: int = 20
    min_docs: int = 3


class LineIndex:
    """Incremental index of line keys, stored in a folder as sorted runs of 128-bit hashes.

    All runs share the same bucketing and sort order, so a batch is merge-joined against them
    without shuffling them. Each batch writes a level 0 run, and `fan_in` runs at one level are
    compacted into one run at the next. This keeps both the number of runs and the write
    amplification logarithmic.

    Each document id must belong to a single batch. A batch is committed by writing one manifest,
    so an interrupted batch is safe to retry. Only one writer is supported at a time, and an
    existing index keeps its original number of `buckets`. The caller is responsible for deleting
    runs superseded by compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: LineRules = LineRules(),
        fan_in: int = 4,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("Compaction needs a fan-in of at least 2.")
        self._spark = spark
        self._rules = rules
        self._fan_in = fan_in
        self._folder = Folder(spark, path)
        manifests = [
            name for name in self._folder.names("manifests") if name.endswith(".json")
        ]
        if manifests:
            self._state = self._folder.read_json(f"manifests/{manifests[-1]}")
        else:
            buckets = buckets or default_buckets(spark)
            self._state = {
                "rules": asdict(rules),
                "buckets": buckets,
                "batches": [],
                "runs": {},
            }
        if self._state["rules"] != asdict(rules):
            raise ValueError(
                f"The index in {path} was built for {self._state['rules']}."
            )

    @property
    def runs(self) -> dict[str, int]:
        """Mapping from each active run's subfolder to its level."""
        return dict(self._state["runs"])

    def add(self, docs: DataFrame, batch_id: str, version: str | None = None) -> None:
        """Index the lines of `docs`, unless `batch_id` has already been added.

        Re-adding a batch requires the same `version`, such as a fingerprint of its files.
        """
        self.add_hashes(line_hashes(docs, self._rules), batch_id, version)

    def add_hashes(
        self, hashes: DataFrame, batch_id: str, version: str | None = None
    ) -> None:
        """Index a batch as `add` does, using its precomputed `line_hashes`.

        A hash is omitted from the new run if it cannot change the result: an existing run already
        counts at least `min_docs` documents for it and has a larger maximum id than the batch.
        """
        versions = {batch_id: version} | self._state.get("versions", {})
        if versions[batch_id] != version:
            raise FileExistsError(
                f"The index holds other contents as the batch {batch_id}."
            )
        if batch_id in self._state["batches"]:
            return
        new_run = (
            hashes.select("line_hash", "id_key")
            .distinct()
            .groupBy("line_hash")
            .agg(F.count("*").alias("n_docs"), F.max("id_key").alias("keeper"))
            .repartition(self._state["buckets"], "line_hash")
        )
        for name in self.runs:
            boilerplate = self._read(name).where(
                F.col("n_docs") >= self._rules.min_docs
            )
            boilerplate = boilerplate.selectExpr(
                "line_hash AS old_hash", "keeper AS old_keeper"
            )
            is_redundant = F.expr("line_hash = old_hash AND keeper < old_keeper")
            new_run = new_run.join(boilerplate.hint("merge"), is_redundant, "left_anti")
        runs = self._compacted(self.runs | {self._write(new_run): 0})
        batches = [*self._state["batches"], batch_id]
        state = self._state | {"runs": runs, "batches": batches, "versions": versions}
        self._folder.write_json(f"manifests/{len(state['batches']):010}.json", state)
        self._state = state

    def drop_lines(self, docs: DataFrame, hashes: DataFrame | None = None) -> DataFrame:
        """Apply `drop_boilerplate_lines` to indexed documents, using counts from all batches.

        Pass their stored `line_hashes` to avoid recomputing them.
        """
        hashes = line_hashes(docs, self._rules) if hashes is None else hashes
        boilerplate = self._looked_up(hashes).where(
            F.col("n_docs") >= self._rules.min_docs
        )
        lines_to_drop = (
            join_aggregate_salted(hashes, boilerplate.drop("n_docs"), "line_hash")
            .where("id_key <> keeper")
            .groupBy(*Documents.KEY)
            .agg(F.collect_set("line_no").alias("lost"))
        )

        def rebuild_text(lines: Column) -> Column:
            retained_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), "lost"
            )
            return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

        documents = Documents(docs)
        all_lines = F.split("text", "\n")
        unchanged = F.isnull("lost")
        return documents.with_results(
            documents.rows.join(lines_to_drop, Documents.KEY, "left"),
            text=F.when(unchanged, F.col("text")).otherwise(
                bind_once(all_lines, rebuild_text)
            ),
            n_lines=F.size(all_lines).cast("long"),
            n_dropped=F.when(unchanged, 0).otherwise(F.size("lost")).cast("long"),
        )

    def _looked_up(self, hashes: DataFrame) -> DataFrame:
        """Aggregate each hash's stats across all runs, shuffling only the lookup keys."""
        lookup_keys = hashes.select("line_hash").distinct()
        stats = lookup_keys.repartition(self._state["buckets"], "line_hash").selectExpr(
            "line_hash", "0L AS n_docs", "bigint(NULL) AS keeper"
        )
        for name in self.runs:
            run = self._read(name).toDF("line_hash", "more_docs", "other_keeper")
            stats = stats.join(run.hint("merge"), "line_hash", "left").selectExpr(
                "line_hash",
                "n_docs + coalesce(more_docs, 0) AS n_docs",
                "greatest(keeper, other_keeper) AS keeper",
            )
        return stats

    def _compacted(self, runs: dict[str, int]) -> dict[str, int]:
        """Compact full levels, combining cascading compactions into a single pass."""
        level = 0
        while list(runs.values()).count(level) + (level > 0) >= self._fan_in:
            level += 1
        to_compact = [name for name in runs if runs[name] < level]
        remaining = {name: runs[name] for name in runs if name not in to_compact}
        return (
            remaining | {self._write(self._merged(to_compact)): level}
            if to_compact
            else runs
        )

    def _merged(self, names: list[str]) -> DataFrame:
        """Merge the named runs into one row per hash.

        The runs are read as plain Parquet files. Spark 4.1 treats a union of bucketed scans as
        bucketed but does not co-locate matching buckets, which would leave equal hashes unmerged.
        """
        df = self._spark.read.schema(_RUN).parquet(
            *[self._folder / name for name in names]
        )
        by_hash = df.repartition(self._state["buckets"], "line_hash").groupBy(
            "line_hash"
        )
        return by_hash.agg(
            F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
        )

    def _read(self, name: str) -> DataFrame:
        path = self._folder / name
        return read_bucketed(
            self._spark, path, _RUN, "line_hash", self._state["buckets"]
        )

    def _write(self, run: DataFrame) -> str:
        name = f"runs/{uuid.uuid4().hex}"
        write_bucketed(run, self._folder / name, "line_hash", self._state["buckets"])
        return name


def line_hashes(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return the document key, 0-based `line_no` and `line_hash` of lines that meet `min_length`."""
    lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    stripped = F.btrim("line", F.lit(WHITESPACE))
    key = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return (
        Documents(docs)
        .rows.select(*Documents.KEY, lines)
        .where(F.length(stripped) >= rules.min_length)
        .select(*Documents.KEY, "line_no", F.unhex(F.md5(key)).alias("line_hash"))
    )


def drop_boilerplate_lines(
    docs: DataFrame, rules: LineRules = LineRules(), batches: int = 4
) -> DataFrame:
    """Remove each boilerplate line from `text`, except in the highest-id document containing it.

    Adds `n_lines` (the original line count) and `n_dropped`. The corpus is split into `batches` id
    ranges and loaded into a new `LineIndex` in descending order, so that redundant hashes can be
    skipped as early as possible. The result does not depend on the number of batches.

    Null text is treated as empty, and empty text counts as one empty line. A document whose lines
    are all removed is kept with empty text. Rows with the same id count as one document, but each
    gets its own result; null ids sort lowest. Other columns are preserved unless they share a name
    with an output column. Even a very long text stays in a single row, and empty input produces
    empty output.
    """
    spark = docs.sparkSession
    scratch_path = new_scratch_path(spark, "lines")
    computed_hashes = line_hashes(docs, rules)
    computed_hashes.write.parquet(f"{scratch_path}/hashes")
    hashes = spark.read.schema(computed_hashes.schema).parquet(f"{scratch_path}/hashes")
    index = LineIndex(spark, scratch_path, rules)
    min_id, max_id = hashes.agg(F.min("id_key"), F.max("id_key")).first()
    if min_id is not None:
        range_size = (max_id - min_id) // batches + 1
        for start_id in reversed(range(min_id, max_id + 1, range_size)):
            in_batch = F.col("id_key").between(
                start_id, min(start_id + range_size - 1, max_id)
            )
            index.add_hashes(hashes.where(in_batch), f"from {start_id}")
    return index.drop_lines(docs, hashes)
