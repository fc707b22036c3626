"""Group near-duplicate documents: find candidates by min-max hashing, verify on full shingle sets.

1. Documents with the same shingle set collapse into one node, so exact duplicates add no more work.
2. Nodes that match on a band share a bucket, whose minimum node is its pivot. Buckets with the same
   pivot form a family, so a node's text is shuffled once per family rather than once per band.
3. Each family is verified in blocks that fit in a task, each including the pivot. A block returns
   only a spanning forest of its edges. This fully verifies all but the large families. Those
   overlap heavily, so in this step a node is verified only in the largest of them.
4. In a large family of near-duplicates, most nodes are now in one component. The remaining nodes
   (`strays`) are compared block by block with every node they could still match. Overlapping
   families are merged first where that saves comparisons, and each text is reduced once to the few
   shingles in which it differs from its family's reference set.

A candidate is skipped only if it is already connected or provably too different, and pairs are
never materialized as rows. Only step 4 can be superlinear: O(remaining nodes * family size).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from leadloom.llm.arrays import (
    label_connected_components,
    list_array,
    mix,
    counts_to_offsets,
)
from leadloom.llm.columns import (
    Documents,
    repartition_and_group,
    id_key,
    join_aggregate_salted,
)
from leadloom.llm.parcels import (
    PACKET_SCHEMA,
    answered,
    bucket_count,
    pack_for_buckets,
    unpack,
)
from leadloom.llm.shingles import ShingleSets, SimilarityConfig, find_similar_pairs
from leadloom.llm.slabs import (
    Columns,
    Slabs,
    make_table_builder,
    lookup_texts,
    with_slab,
)
from leadloom.operators.components import connected_components, with_component
from leadloom.operators.joins import lookup_join
from leadloom.operators.key_filter import KeyFilter
from leadloom.workspace import materialize

# Target block size in bytes. The minimum node weight limits a block of this size to 512 nodes.
BLOCK_BYTES = 2 << 20
_MIN_WEIGHT = 4096
# Limit a block of differences to 2,048 nodes. Sample about this many members for the reference set.
_MIN_DIFFERENCE_WEIGHT = 1024
_REFERENCE_MEMBERS = 9
# Merged families may take this many times the comparisons, since their texts are shuffled only once.
_MERGE_ALLOWANCE = 4

_SKETCH_SCHEMA = "row_id long, doc_id long, weight long, n_shingles long, shingles binary, bands array<long>"
# A shingle, with the minimum and maximum ids of the components that contain it.
_SHINGLE_RANGE_DTYPE = np.dtype(
    [("shingle", "<u8"), ("least", "<i8"), ("greatest", "<i8")]
)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id)` for every row, based on its full `text`.

    `component_id` is the minimum id in the row's connected component. Texts that are null, empty or
    without words have no shingles and no edges. Rows with the same id are separate documents. A
    null id is never the minimum of a group that has a non-null id. Other columns are ignored, and
    empty input returns no rows. A very long text is processed by a single task, using memory
    proportional to its length.
    """
    slabs = Slabs(docs)
    sketches = materialize(
        slabs.map(lambda slab: _compute_sketches(slab, similarity), _SKETCH_SCHEMA)
    )
    non_empty = sketches.where("n_shingles > 0")
    nodes = materialize(
        non_empty.groupBy("shingles", "n_shingles", "bands").agg(
            F.min("row_id").alias("node"),
            F.min("doc_id").alias("least_id"),
            F.max("weight").alias("weight"),
        )
    )
    labels = _CandidateVerifier(slabs, similarity).components(_families(nodes))
    labelled = materialize(
        _with_component_labels(nodes.select("node", "shingles", "least_id"), labels)
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    component_lookup = join_aggregate_salted(
        labelled, component_ids, "component"
    ).select("shingles", "component_id")
    grouped = lookup_join(non_empty, component_lookup, "shingles").select(
        "doc_id", "n_shingles", "component_id"
    )
    return grouped.union(
        sketches.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs`, unchanged, with the minimum id of a `group_near_duplicates` group.

    Rows with the same id and text are deduplicated. Null ids are treated as equal here.
    """
    groups = group_near_duplicates(docs, similarity)
    by_id = groups.groupBy(id_key(F.col("doc_id")).alias("id_key"))
    id_stats = by_id.agg(
        F.expr("any(doc_id <=> component_id) AS stays"), F.expr("count(*) rows")
    )
    flagged_ids = materialize(id_stats.where("rows > 1 OR NOT stays"))
    documents = Documents(docs)
    rows = KeyFilter(flagged_ids, "id_key").mark(documents.rows, "is_doubtful")
    deduplicated = rows.where("NOT is_doubtful")
    repeated_ids = flagged_ids.where("stays")
    if not repeated_ids.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy(*Documents.KEY).orderBy("doc_id")
        )
        duplicates = rows.where("is_doubtful").join(repeated_ids, "id_key", "left_semi")
        deduplicated = deduplicated.unionByName(
            duplicates.withColumn("copy", row_number).where("copy = 1").drop("copy")
        )
    return documents.with_results(deduplicated)


def _compute_sketches(slab: pa.Table, similarity: SimilarityConfig) -> Columns:
    sets = ShingleSets(slab["text"], similarity.shingle_words)
    bands = sets.band_keys(similarity)
    return {
        "row_id": slab["row_id"],
        "doc_id": slab["doc_id"],
        "weight": np.maximum(pc.binary_length(slab["text"]).to_numpy(), _MIN_WEIGHT),
        "n_shingles": sets.sizes,
        "shingles": sets.fingerprints(),
        "bands": list_array(
            counts_to_offsets(np.full(len(bands), similarity.bands)), bands.ravel()
        ),
    }


def _families(nodes: DataFrame) -> DataFrame:
    """Return `(pivot, node, weight)` for every node of every family, including the pivot."""
    banded = nodes.select("node", "weight", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    pivots = buckets.where("size > 1").drop("size")
    members = join_aggregate_salted(banded, pivots, "band").select(
        "pivot", "node", "weight"
    )
    return materialize(members.distinct())


def _with_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    joined = rows.join(labels, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _compute_family_layouts(members: DataFrame, family: str = "pivot") -> DataFrame:
    """Return each multi-component family's `heaviest` component, its weight and that of the rest."""
    component_weights = members.groupBy(family, "component").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_weights.groupBy(family).agg(
        F.expr("max(struct(weight, component)).component AS heaviest"),
        F.expr("max(weight) AS main"),
        F.expr("sum(weight) - max(weight) AS strays"),
    )
    return layouts.where("strays > 0").withColumn(
        "work", F.expr("1d * strays * (strays + main)")
    )


def _merge_overlapping_families(members: DataFrame) -> DataFrame:
    """Return the multi-component families, merging overlapping ones within `_MERGE_ALLOWANCE`."""
    members = materialize(
        join_aggregate_salted(
            members, _compute_family_layouts(members).select("pivot", "work"), "pivot"
        )
    )
    min_pivots = members.groupBy("node").agg(F.min("pivot").alias("home"))
    overlaps = members.join(min_pivots, "node").select("pivot", "home")
    families = with_component(
        members.select("pivot", "work").distinct(), "pivot", overlaps
    )
    families = materialize(families.withColumnRenamed("component", "clan"))
    members = lookup_join(members.drop("work"), families.drop("work"), "pivot")
    unmerged_costs = families.groupBy("clan").agg(F.sum("work").alias("work_apart"))
    costs = _compute_family_layouts(members.drop("pivot").distinct(), "clan").join(
        unmerged_costs, "clan"
    )
    merge_flags = costs.selectExpr(
        "clan", f"work <= {_MERGE_ALLOWANCE} * work_apart AS is_merged"
    )
    reassigned = join_aggregate_salted(members, merge_flags, "clan").selectExpr(
        "if(is_merged, clan, pivot) AS pivot", "node", "component", "weight"
    )
    return materialize(reassigned.distinct())


def _block_count(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_BYTES)


def _block_of_node(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count))


class _CandidateVerifier:
    """Verifies candidate pairs against the texts stored in the slabs."""

    def __init__(self, slabs: Slabs, similarity: SimilarityConfig):
        self._slabs, self._similarity = slabs, similarity

    def components(self, families: DataFrame) -> DataFrame:
        """Return `(node, component)` for the nodes that have at least one edge."""
        sizes = families.groupBy("pivot").agg(
            _block_count(F.sum("weight")).alias("blocks")
        )
        members = materialize(join_aggregate_salted(families, sizes, "pivot"))
        if members.where("blocks > 1").isEmpty():
            return materialize(connected_components(self._links(members)))
        largest_family = F.expr("max(struct(blocks, -pivot, pivot)).pivot AS home")
        primary_pivots = members.where("blocks > 1").groupBy("node").agg(largest_family)
        members = materialize(members.join(primary_pivots, "node", "left"))
        deferred_flags = members.groupBy("pivot").agg(
            F.expr("every(home IS NOT NULL) AS waits")
        )
        members = materialize(join_aggregate_salted(members, deferred_flags, "pivot"))
        first_pass = members.where(
            "NOT waits OR pivot = home OR pivot = node AND blocks > 1"
        )
        labels = materialize(connected_components(self._links(first_pass)))
        unresolved = self._within_reach(
            materialize(_with_component_labels(members.where("waits"), labels))
        )
        unresolved = unresolved.select("pivot", "node", "component", "weight")
        if _compute_family_layouts(unresolved).isEmpty():
            return labels
        differences = materialize(
            self._differences(_merge_overlapping_families(unresolved))
        )
        return connected_components(labels.union(self._stray_links(differences)))

    def _within_reach(self, members: DataFrame) -> DataFrame:
        """Keep the members that share enough shingles with other components to possibly match.

        With threshold t, a match needs an intersection of at least t times the size of either set,
        and t / (1 + t) times the sum of both sizes. This prunes pages that only share a template.
        """
        ratio = self._similarity.ratio
        numerator = ratio.numerator
        denominator = ratio.denominator
        with_counts = members.join(self._foreign_shingles(members), "node")
        candidates = materialize(
            with_counts.where(f"n_foreign * {denominator} >= n_shingles * {numerator}")
        )
        min_sizes = candidates.groupBy("pivot").agg(
            F.min("n_shingles").alias("smallest")
        )
        has_min_overlap = f"n_foreign * {denominator + numerator} >= (n_shingles + smallest) * {numerator}"
        return materialize(
            join_aggregate_salted(candidates, min_sizes, "pivot").where(has_min_overlap)
        )

    def _foreign_shingles(self, members: DataFrame) -> DataFrame:
        """Return `n_shingles` and `n_foreign`, an upper bound on cross-component shingles, per node."""
        rows = with_slab(
            members.selectExpr("node AS row_id", "component", "weight").distinct()
        )
        num_buckets = bucket_count(
            rows.sparkSession, rows.agg(F.sum("weight")).first()[0] // 4
        )
        shingle_words = self._similarity.shingle_words

        def pack_shingle_ranges(slab: pa.Table, requested: pa.Table) -> Columns:
            sets = ShingleSets(lookup_texts(slab, requested), shingle_words)
            components = requested["component"].to_numpy()[sets.owners]
            ranges, _ = _aggregate_shingle_ranges(sets.hashes, components, components)
            return pack_for_buckets(
                slab, ranges, mix(ranges["shingle"]) % np.uint64(num_buckets)
            )

        def count_shared_shingles(slab: pa.Table, slab_inputs: pa.Table) -> Columns:
            requested = slab_inputs.filter(slab_inputs["row_id"].is_valid())
            sets = ShingleSets(lookup_texts(slab, requested), shingle_words)
            shared_shingles = unpack(
                slab_inputs.filter(slab_inputs["records"].is_valid()), np.dtype("<u8")
            )
            row_indices = sets.owners[np.isin(sets.hashes, shared_shingles)]
            shared_counts = np.bincount(row_indices, minlength=len(requested))
            return {
                "node": requested["row_id"],
                "n_shingles": sets.sizes,
                "n_foreign": shared_counts,
            }

        replies = answered(
            self._slabs.map_with(rows, pack_shingle_ranges, PACKET_SCHEMA),
            _SHINGLE_RANGE_DTYPE,
            _find_cross_component_shingles,
        )
        rows_and_replies = rows.unionByName(replies, allowMissingColumns=True)
        return self._slabs.map_with(
            rows_and_replies,
            count_shared_shingles,
            "node long, n_shingles long, n_foreign long",
        )

    def _differences(self, members: DataFrame) -> DataFrame:
        """Return members with `n_shingles`, `differences` from the reference set and their `weight`."""
        sizes = members.groupBy("pivot").agg(
            _block_count(F.sum("weight")).alias("blocks"), F.count("*").alias("size")
        )
        is_reference = F.pmod(F.xxhash64("pivot", "node"), "size") < _REFERENCE_MEMBERS
        flagged = join_aggregate_salted(members, sizes, "pivot").withColumn(
            "is_reference", is_reference
        )
        shingle_words = self._similarity.shingle_words
        passthrough_columns = ["pivot", "node", "component"]
        schema = "pivot long, node long, component long, n_shingles long, differences array<long>"
        as_table = make_table_builder(schema)

        def compute_differences(block: pa.Table) -> pa.Table:
            sets = ShingleSets(block["text"], shingle_words)
            differences = sets.differences(block["is_reference"].to_numpy())
            results = {"n_shingles": sets.sizes, "differences": differences}
            return as_table(
                {name: block[name] for name in passthrough_columns} | results
            ).filter(block["is_own"])

        rows = self._in_blocks(flagged, "is_reference").applyInArrow(
            compute_differences, schema
        )
        weight = F.expr(f"greatest(8L * size(differences), {_MIN_DIFFERENCE_WEIGHT})")
        return rows.withColumn("weight", weight)

    def _stray_links(self, members: DataFrame) -> DataFrame:
        """Compare each block outside a family's heaviest component with every block of that family.

        Comparisons use the shingle differences. The heaviest component's blocks are numbered last.
        """
        ratio = self._similarity.ratio

        def verify_block_pair(block_pair: pa.Table) -> pa.Table:
            block_pair = block_pair.sort_by("block")
            split = int(
                (block_pair["block"].to_numpy() == block_pair["first"].to_numpy()).sum()
            )
            is_same_block = block_pair["first"][0] == block_pair["second"][0]
            sides = (
                (block_pair, block_pair)
                if is_same_block
                else (block_pair[:split], block_pair[split:])
            )
            left, right = find_similar_pairs(*sides, ratio)
            nodes = block_pair["node"].to_numpy()
            roots = nodes[
                label_connected_components(
                    left, right + len(block_pair) - len(sides[1]), len(block_pair)
                )
            ]
            return pa.table(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )

        block_counts = {
            "strays": _block_count(F.col("strays")),
            "main": _block_count(F.col("main")),
        }
        is_outside_main = F.expr("component <> heaviest")
        num_outside_blocks = F.col("strays")
        own_block = F.when(is_outside_main, _block_of_node("strays")).otherwise(
            num_outside_blocks + _block_of_node("main")
        )
        other_blocks = F.sequence(
            F.lit(0),
            num_outside_blocks
            + F.when(is_outside_main, F.col("main")).otherwise(0)
            - 1,
        )
        block_pairs = (
            join_aggregate_salted(
                members,
                _compute_family_layouts(members).withColumns(block_counts),
                "pivot",
            )
            .select(
                *members.columns,
                own_block.alias("block"),
                F.explode(other_blocks).alias("other"),
            )
            .selectExpr(
                "*", "least(block, other) AS first", "greatest(block, other) AS second"
            )
        )
        by_block_pair = repartition_and_group(block_pairs, "pivot", "first", "second")
        return by_block_pair.applyInArrow(verify_block_pair, "node long, root long")

    def _in_blocks(self, members: DataFrame, replicate_if: str) -> GroupedData:
        """Add `text` and group by `pivot` and `block`, copying `replicate_if` rows to every block."""
        all_blocks = F.expr("sequence(0L, blocks - 1)")
        own_block = _block_of_node("blocks")
        memberships = F.collect_list(F.struct(*members.columns)).alias("places")
        requested = members.groupBy(F.col("node").alias("row_id")).agg(memberships)
        blocks = F.when(F.expr(replicate_if), all_blocks).otherwise(F.array(own_block))
        return (
            self._slabs.with_text(requested)
            .select("text", F.inline("places"))
            .withColumn("block", F.explode(blocks))
            .withColumn("is_own", F.col("block") == own_block)
            .groupBy("pivot", "block")
        )

    def _links(self, members: DataFrame) -> DataFrame:
        """Return a spanning forest of the edges within each block of each family."""
        similarity = self._similarity
        schema = "node long, root long"
        as_table = make_table_builder(schema)

        def verify_block(block: pa.Table) -> pa.Table:
            nodes = block["node"].to_numpy()
            sets = ShingleSets(block["text"], similarity.shingle_words)
            roots = nodes[sets.clusters(similarity.ratio)]
            return as_table(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )

        return self._in_blocks(members, "node = pivot").applyInArrow(
            verify_block, schema
        )


def _aggregate_shingle_ranges(
    shingles: np.ndarray, min_components: np.ndarray, max_components: np.ndarray
):
    """Return a min/max component record per distinct shingle, and each input's record index."""
    distinct, inverse = np.unique(shingles, return_inverse=True)
    mins = np.full(len(distinct), np.iinfo(np.int64).max)
    maxes = np.full(len(distinct), -1)
    np.minimum.at(mins, inverse, min_components)
    np.maximum.at(maxes, inverse, max_components)
    return (
        np.rec.fromarrays([distinct, mins, maxes], dtype=_SHINGLE_RANGE_DTYPE),
        inverse,
    )


def _find_cross_component_shingles(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles found in two or more components, for each slab that contains them."""
    merged, inverse = _aggregate_shingle_ranges(
        records["shingle"], records["least"], records["greatest"]
    )
    request_indices = np.flatnonzero((merged["least"] != merged["greatest"])[inverse])
    return records["shingle"][request_indices], request_indices
