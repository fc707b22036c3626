"""Mine hard negatives: rows with a different label that score almost as high as a true positive.

Mining runs two exact cover tree searches. The first finds each anchor's positives among rows with
the same label. Each positive defines a score window, which the second searches for negatives.

The top level of the second tree is distributed across the cluster. Its centres come from a bounded
sample, each candidate is assigned to the cell of its nearest centre, and the covering radii are
computed over all candidates. An anchor is routed only to cells whose bounds overlap one of its
windows. Cells of any size are split into shards, and each task searches one shard's `CoverTree`
for one block of anchors.

Duplicate candidates tie in every search, so bounds cannot prune them. Only the duplicates that
could appear in a result are indexed, and large groups of duplicate anchors share their searches.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm.arrays import list_array, counts_to_offsets, to_single_array
from leadloom.llm.columns import (
    repartition_and_group,
    join_aggregate_salted,
    select_and_cast,
    shuffle_partitions,
)
from leadloom.llm.cover_tree import (
    BoundingBalls,
    CoverTree,
    WindowedTopK,
    lift_to_unit_sphere,
)
from leadloom.llm.vectors import (
    SCORE_LIMIT,
    as_matrix,
    checked_score,
    row_fingerprint,
    with_norm,
    join_sizes,
)
from leadloom.operators.joins import lookup_join
from leadloom.session import run_concurrently
from leadloom.workspace import materialize

# Approximate limits on candidates per shard. The maximum also applies to anchors per block.
MAX_SHARD_ROWS = 16_384
MIN_SHARD_ROWS = 256
# Limits on all data that is collected and broadcast: the sample and the centres chosen from it.
SAMPLE_ROWS = 4096
MAX_CELLS = 512
# With fewer duplicates of an anchor, searching each one is cheaper than deduplicating them.
MIN_SHARED_ANCHORS = 256
_ANCHOR_BATCH_SIZE = 2048

_RESULT_SCHEMA = "anchor long, window long, vec_id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Number of positives per anchor, number of negatives per positive, and the score window.

    A negative must score between `least_percent` and `most_percent` of its positive's score,
    inclusive. An upper limit below 100 excludes rows that are probably mislabelled positives.
    """

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    most_percent: int = 100

    def __post_init__(self):
        if min(self.positives, self.negatives) < 1:
            raise ValueError(
                "At least one positive and one negative must be asked for."
            )
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError("The window must lie between 0 and 100 percent.")


def mine_hard_negatives(
    anchors: DataFrame, candidates: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return `(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)` rows.

    Both inputs need `vec_id`, `label` and an integer-valued `vector`. Scores are exact inner
    products. An anchor's positives are its top candidates with the same label and a different id.
    Results are ranked from 1 by descending score, with ties broken by ascending id. Positives with
    no negatives are omitted, and a positive that scores below zero has an empty window.

    Rows with a null id, label or vector, or a null or non-finite component, are skipped. Shorter
    vectors, including empty ones, are zero-padded. Duplicate rows count as separate anchors and
    candidates. Other columns are ignored, and empty input produces empty output. The job fails
    only if a score in the output would overflow 64 bits.
    """
    spark = candidates.sparkSession
    numbered = _select_valid_vectors(anchors).withColumn(
        "anchor", F.monotonically_increasing_id()
    )
    queries, corpus = run_concurrently(
        spark,
        lambda: materialize(numbered),
        lambda: materialize(_select_valid_vectors(candidates)),
    )
    corpus = prune_duplicate_candidates(corpus, max(config.positives, config.negatives))
    corpus_size = corpus.count()
    shard_rows = min(
        MAX_SHARD_ROWS, max(MIN_SHARD_ROWS, corpus_size // shuffle_partitions(spark))
    )

    # Hash labels into shared cells so that rare labels don't create more cells than full shards.
    cell = F.pmod(F.xxhash64("label"), F.lit(corpus_size // shard_rows + 1)).alias(
        "cell"
    )
    full_range = F.lit([-SCORE_LIMIT]).alias("lows"), F.lit([SCORE_LIMIT]).alias(
        "highs"
    )

    def find_positives(df: DataFrame) -> DataFrame:
        by_label = df.select("*", cell, *full_range), corpus.select("*", cell)
        return _search_cells(*by_label, shard_rows, config.positives, same_label=True)

    search_map = deduplicate_searches(queries, find_positives)
    if search_map is not None:
        queries = materialize(
            queries.join(search_map.where("anchor <> searched"), "anchor", "left_anti")
        )
    positives = materialize(
        find_positives(queries)
        .groupBy("anchor")
        .agg(
            F.expr("sort_array(collect_list(struct(rank, vec_id, score))) AS positives")
        )
        .join(queries, "anchor")
    )

    bound_template = (
        "transform(positives, p -> bigint({}(CAST(p.score AS decimal(20)) * {} / 100)))"
    )
    windowed = positives.selectExpr(
        *queries.columns,
        f"{bound_template.format('ceil', config.least_percent)} AS lows",
        f"{bound_template.format('floor', config.most_percent)} AS highs",
    )
    assigned, cells = _assign_cells(corpus, corpus_size, corpus_size // shard_rows // 2)
    negatives = _search_cells(
        _route_anchors_to_cells(windowed, cells),
        assigned,
        shard_rows,
        config.negatives,
        same_label=False,
    )
    triplets = (
        negatives.join(
            positives.selectExpr("anchor", "vec_id AS anchor_id", "positives"), "anchor"
        )
        .selectExpr(
            "anchor AS searched",
            "anchor_id",
            "positives[int(window)].vec_id AS positive_id",
            "rank",
            "vec_id AS negative_id",
            "positives[int(window)].score AS positive_score",
            "score AS negative_score",
        )
        .withColumn("positive_score", checked_score("positive_score"))
    )
    if search_map is None:
        return triplets.drop("searched")
    triplets = materialize(triplets)
    duplicates = search_map.where("anchor <> searched").selectExpr(
        "searched", "vec_id AS anchor_id"
    )
    reused_triplets = lookup_join(
        duplicates, triplets.drop("anchor_id"), "searched", "inner"
    )
    return triplets.unionByName(reused_triplets).drop("searched")


def deduplicate_searches(
    queries: DataFrame, find_positives: Callable[[DataFrame], DataFrame]
) -> DataFrame | None:
    """Map heavily duplicated anchors to the representative anchor whose results they reuse.

    Returns `(anchor, vec_id, searched)`, or None if no anchor has enough duplicates.

    Anchors with the same label and vector differ only in the id they exclude, which matters only
    if that id is among the positives when no id is excluded. A group of any size therefore needs
    one search per such id, plus one for all its remaining members.
    """
    fingerprints = queries.select(
        "anchor", "vec_id", row_fingerprint("label", "vector")
    )
    groups = materialize(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("anchor").alias("anchor"), F.count("*").alias("copies"))
        .where(F.col("copies") >= MIN_SHARED_ANCHORS)
    )
    if groups.isEmpty():
        return None
    representatives = join_sizes(queries, groups.select("anchor"), "anchor", "inner")
    top_k = find_positives(
        representatives.withColumn("vec_id", F.lit(None).cast("long"))
    )
    top_k = (
        top_k.join(groups, "anchor")
        .groupBy("fingerprint")
        .agg(F.expr("collect_set(vec_id) ids"))
    )
    members = join_aggregate_salted(fingerprints, top_k, "fingerprint").selectExpr(
        "anchor",
        "vec_id",
        "fingerprint || ':' || array_position(ids, vec_id) AS search",
    )
    searches = members.groupBy("search").agg(F.min("anchor").alias("searched"))
    return materialize(
        join_aggregate_salted(members, searches, "search").drop("search")
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    typed = select_and_cast(df, vec_id="long", label="string", vector="array<double>")
    return with_norm(typed.where("label IS NOT NULL"))


def prune_duplicate_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Drop most of the duplicate candidates that cannot rank in the top `k` for any anchor.

    Ties are broken by ascending id, and an anchor excludes only its own id. For each label and
    vector, it is therefore enough to keep `k` rows for each of the `k + 1` smallest ids. Only
    heavily duplicated rows are shuffled. Duplicates are identified by a 128-bit hash.
    """
    cols = candidates.columns
    hashed = candidates.withColumn("lot", F.xxhash64("label", "vector"))
    frequent = materialize(hashed.groupBy("lot").count().where(F.col("count") > 2 * k))
    if frequent.isEmpty():
        return candidates
    with_counts = join_sizes(hashed, frequent, "lot")
    by_id = Window.partitionBy("lot", F.xxhash64(F.lit(1), "label", "vector")).orderBy(
        "vec_id"
    )
    pruned = (
        with_counts.where("count IS NOT NULL")
        .groupBy("lot", *cols)
        .agg(F.least(F.count("*"), F.lit(k)).alias("repeats"))
        .withColumn("place", F.row_number().over(by_id))
        .where(F.col("place") <= k + 1)
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
    )
    return materialize(
        with_counts.where("count IS NULL").select(cols).union(pruned.select(cols))
    )


def _assign_cells(
    corpus: DataFrame, n_rows: int, n_cells: int
) -> tuple[DataFrame, BoundingBalls]:
    """Return the candidates with a `cell` column, and the bounding ball of each cell."""
    max_exprs = "greatest(max(length), 1d)", "greatest(max(size(vector)), 1)"
    max_norm, dim = corpus.selectExpr(*max_exprs).first()
    sample_df = corpus.sample(min(1.0, SAMPLE_ROWS / max(n_rows, 1)), seed=0).limit(
        SAMPLE_ROWS
    )
    sample = as_matrix(sample_df.select("vector").toArrow()["vector"])
    sample = lift_to_unit_sphere(sample if len(sample) else np.zeros((1, 1)), max_norm)
    centres = _sample_farthest_points(sample, min(n_cells, MAX_CELLS))
    centres = np.pad(centres, ((0, 0), (0, dim + 1 - centres.shape[1])))

    def assign_nearest_cell(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = (
                lift_to_unit_sphere(as_matrix(batch["vector"], dim), max_norm)
                @ centres.T
            )
            with_cell = batch.append_column("cell", pa.array(cosines.argmax(axis=1)))
            yield with_cell.append_column("cosine", pa.array(cosines.max(axis=1)))

    schema = f"{corpus.schema.toNullable().toDDL()}, cell long, cosine double"
    assigned = materialize(corpus.mapInArrow(assign_nearest_cell, schema))
    radii = np.zeros(len(centres))
    for cell, cosine in assigned.groupBy("cell").min("cosine").collect():
        radii[cell] = np.arccos(np.clip(cosine, -1, 1))
    return assigned, BoundingBalls(centres, radii, max_norm)


def _sample_farthest_points(points: np.ndarray, max_points: int) -> np.ndarray:
    """Select up to `max_points` points (always at least one) by farthest-point sampling."""
    selected, nearest_cos = [0], points @ points[0]
    while len(selected) < max_points and nearest_cos.min() < 1 - 1e-9:
        selected.append(nearest_cos.argmin())
        nearest_cos = np.maximum(nearest_cos, points @ points[selected[-1]])
    return points[selected]


def _route_anchors_to_cells(queries: DataFrame, cells: BoundingBalls) -> DataFrame:
    """Replicate each anchor to every `cell` whose score bounds overlap one of its windows."""

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ANCHOR_BATCH_SIZE):
                rows = batch.slice(start, _ANCHOR_BATCH_SIZE)
                bounds = cells.bounds(
                    as_matrix(rows["vector"], cells.centres.shape[1] - 1)
                )
                overlaps = _build_score_windows(rows, 1).meet(
                    np.arange(len(rows))[:, None], *bounds
                )
                cell_ids = list_array(
                    counts_to_offsets(overlaps.sum(axis=1)), np.nonzero(overlaps)[1]
                )
                yield rows.append_column("cells", cell_ids)

    routed = queries.mapInArrow(
        add_cells, f"{queries.schema.toNullable().toDDL()}, cells array<long>"
    )
    return routed.select(*queries.columns, F.explode("cells").alias("cell"))


def _search_cells(
    queries: DataFrame, corpus: DataFrame, shard_rows: int, k: int, same_label: bool
) -> DataFrame:
    """Search each anchor's cells and return the top `k` candidates per window, with `rank`."""

    def count_splits(df: DataFrame, split_size: int, col_name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / split_size).alias(col_name))

    blocks = count_splits(queries, MAX_SHARD_ROWS, "blocks")
    shards = count_splits(corpus, shard_rows, "shards")
    layout = blocks.join(shards, "cell")
    common_cols = ["cell", "vec_id", "label", "vector"]
    combined = queries.select(*common_cols, "anchor", "lows", "highs").unionByName(
        corpus.select(*common_cols), allowMissingColumns=True
    )
    shard_expr = "array(pmod(xxhash64(vec_id, vector, task), shards))"
    block_expr = "array(pmod(xxhash64(anchor), blocks))"
    tiled = (
        join_sizes(
            combined.withColumn("task", F.spark_partition_id()), layout, "cell", "inner"
        )
        .selectExpr(
            "*",
            f"explode(nvl2(anchor, sequence(0, shards - 1), {shard_expr})) AS shard",
        )
        .selectExpr(
            "*",
            f"explode(nvl2(anchor, {block_expr}, sequence(0, blocks - 1))) AS block",
        )
        .select(*combined.columns, "shard", "block")
    )

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(list(batches))
        block = tile.filter(tile["anchor"].is_valid())
        shard = tile.filter(tile["anchor"].is_null())
        yield from _search_shard(block, shard, k, same_label)

    by_score = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    matches = repartition_and_group(tiled, "cell", "shard", "block").applyInArrow(
        search_tile, _RESULT_SCHEMA
    )
    return matches.withColumn("rank", F.row_number().over(by_score)).where(
        F.col("rank") <= k
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    if not (len(block) and len(shard)):
        return
    vectors = as_matrix(shard["vector"])
    ids = shard["vec_id"].to_numpy()
    tree = CoverTree(vectors, ids)
    labels = to_single_array(shard["label"]).dictionary_encode()
    label_codes = labels.indices.to_numpy()

    def search_batch(batch: pa.Table) -> pa.RecordBatch:
        anchor_ids = batch["vec_id"].fill_null(0).to_numpy()
        windows = _build_score_windows(batch, k)
        has_null_id = batch["vec_id"].is_null().to_numpy()
        anchor_label_codes = (
            pc.index_in(batch["label"], labels.dictionary).fill_null(-1).to_numpy()
        )

        def is_eligible(anchor: np.ndarray, row: np.ndarray) -> np.ndarray:
            labels_match = anchor_label_codes[anchor] == label_codes[row]
            if not same_label:
                return ~labels_match
            return labels_match & (
                has_null_id[anchor] | (anchor_ids[anchor] != ids[row])
            )

        tree.search(as_matrix(batch["vector"], vectors.shape[1]), windows, is_eligible)
        anchor, *match_columns = windows.results()
        columns = [batch["anchor"].to_numpy()[anchor], *match_columns]
        return pa.record_batch(columns, ["anchor", "window", "vec_id", "score"])

    for start in range(0, len(block), _ANCHOR_BATCH_SIZE):
        yield search_batch(block.slice(start, _ANCHOR_BATCH_SIZE))


def _build_score_windows(anchors: pa.Table | pa.RecordBatch, k: int) -> WindowedTopK:
    """Build the score windows, padding with empty ones so every anchor has the same number."""
    lows = as_matrix(anchors["lows"])
    highs = as_matrix(anchors["highs"])
    counts = to_single_array(anchors["lows"]).value_lengths().to_numpy()
    return WindowedTopK(
        np.where(np.arange(lows.shape[1]) < counts[:, None], lows, 1), highs, k
    )
