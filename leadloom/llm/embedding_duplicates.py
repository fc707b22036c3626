"""Group near-duplicate embeddings by cosine similarity.

A forest of spill trees generates candidate leaves, whose members are compared in double precision.
Pairs are never shuffled. Each pair is assigned to the first leaf containing both vectors, which a
task determines from each vector's list of earlier leaves. A leaf therefore emits only a count of
new links and one connected-component edge per member. Pairs found by several trees are verified
only once.

Exact duplicates are collapsed into one weighted vector. In a dense cluster of near duplicates, the
core is linked without pairwise comparison, and the rest is compared in tiles spread across tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.arrays import (
    expand_group_indices,
    label_connected_components,
    to_single_array,
)
from leadloom.llm.columns import (
    repartition_and_group,
    join_aggregate_salted,
    select_and_cast,
)
from leadloom.llm.spill_trees import ForestConfig, assign_candidate_leaves
from leadloom.llm.vectors import (
    DeduplicatedVectors,
    as_matrix,
    finite_or_null,
    normalize_rows,
    join_sizes,
)
from leadloom.operators.components import connected_components
from leadloom.workspace import materialize

# Approximate maximum number of vectors on each side of a tile.
BLOCK_ROWS = 2048


def group_similar_embeddings(
    embeddings: DataFrame, config: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return `(vec_id, n_links, component_id)` for each `(vec_id, label, embedding)` input row.

    Rows with the same label are linked if the forest finds the pair and their cosine similarity
    meets the threshold. Pairs below the threshold are never linked, and exact duplicates always
    are. `n_links` counts the other rows linked directly, and `component_id` is the minimum id in
    the row's connected component, including its own.

    A row has no links if its label or vector is null, or if the vector is empty, all zeros or has
    a null or non-finite component. Shorter vectors are zero-padded. Duplicate rows and rows with
    null ids are treated like any other; a component with only null ids has a null `component_id`.
    Other columns are ignored, and empty input produces empty output.
    """
    typed = select_and_cast(
        embeddings, vec_id="long", label="string", embedding="array<double>"
    )
    vector = F.when(
        F.exists("embedding", lambda x: x != 0), finite_or_null("embedding")
    )
    deduped = DeduplicatedVectors(
        typed.select("vec_id", "label", vector.alias("vector"))
    )
    by_point = assign_candidate_leaves(deduped.distinct, config).groupBy("key")
    leaves = F.expr("sort_array(collect_set(leaf)) AS leaves")
    point_leaves = by_point.agg(leaves, F.expr("min_by(is_core, leaf) AS is_core"))
    points = materialize(deduped.distinct.join(point_leaves, "key"))
    merged = _merge_neighbourhoods(points, config.leaf_rows)
    edges = materialize(
        _find_leaf_links(merged, config.threshold).union(_find_core_links(points))
    )

    link_counts = edges.groupBy("key").agg(F.sum("links").alias("links"))
    components = connected_components(edges.select("key", "root")).toDF(
        "key", "component"
    )
    ids = points.select("key", "least_id")
    linked = materialize(ids.join(components, "key").join(link_counts, "key"))
    component_ids = linked.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    assignments = join_aggregate_salted(
        linked.drop("least_id"), component_ids, "component"
    )
    groups = deduped.distinct.join(assignments, "key", "left").selectExpr(
        "fingerprint",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component_id, least_id) AS component_id",
    )
    return deduped.spread(groups.where("n_links > 0"), "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) component_id",
    )


def _merge_neighbourhoods(points: DataFrame, rows: int) -> DataFrame:
    """Merge each label's neighbourhoods (mostly single pairs) into leaves of about `rows` rows."""
    pool_count = F.expr(
        f"ceil(sum(size(filter(leaves, leaf -> leaf >= 0))) / {rows}) AS pools"
    )
    large_labels = points.groupBy("label").agg(pool_count).where("pools > 1")
    pool_id = "shiftrightunsigned(xxhash64(label, leaf % coalesce(pools, 1)), 1)"
    leaves = f"sort_array(array_distinct(transform(leaves, leaf -> if(leaf < 0, leaf, {pool_id}))))"
    return join_sizes(points, large_labels, "label").withColumn(
        "leaves", F.expr(leaves)
    )


def _find_core_links(points: DataFrame) -> DataFrame:
    """Return `(key, links, root)` for links between points in the core of their first leaf."""
    members = points.where("is_core").selectExpr("key", "copies", "leaves[0] AS leaf")
    cores = members.groupBy("leaf").agg(
        F.sum("copies").alias("rows"), F.min("key").alias("root")
    )
    return join_sizes(members, cores, "leaf").selectExpr(
        "key", "rows - copies AS links", "root"
    )


def _find_leaf_links(points: DataFrame, threshold: float) -> DataFrame:
    """Return `(key, links, root)` for pairs not in the same core, per linked point and tile."""
    members = points.selectExpr("*", "posexplode(leaves) AS (place, leaf)").selectExpr(
        "label",
        "leaf",
        "key",
        "copies",
        "vector",
        "slice(leaves, 1, greatest(place, int(is_core))) AS settled_in",
    )

    def compute_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("key")
        a, b = _find_new_links(tile, threshold)
        keys = tile["key"].to_numpy()
        weights = tile["copies"].to_numpy()
        link_counts = np.bincount(a, weights[b], len(tile)) + np.bincount(
            b, weights[a], len(tile)
        )
        roots = keys[label_connected_components(a, b, len(tile))]
        result = pa.table(
            {"key": keys, "links": link_counts.astype(np.int64), "root": roots}
        )
        return result.filter(pa.array(link_counts > 0))

    tiles = repartition_and_group(in_tiles(members), "label", "leaf", "first", "second")
    return tiles.applyInArrow(compute_tile_links, "key long, links long, root long")


def in_tiles(members: DataFrame) -> DataFrame:
    """Assign each leaf member a `block` and replicate it to that block's `(first, second)` tiles.

    A small leaf is a single block. In a large leaf, the largest group whose pairs are already
    handled elsewhere gets the last blocks, and no tile pairs two of those blocks.
    """
    members = members.withColumn("group", F.get("settled_in", 0))
    large_leaves = (
        members.groupBy("leaf", "group")
        .count()
        .groupBy("leaf")
        .agg(
            F.expr("sum(count) AS size"),
            F.expr(
                "max(struct(if(group IS NULL, 0, count) AS size, group)) AS settled"
            ),
        )
        .where(F.col("size") > BLOCK_ROWS)
        .selectExpr(
            "leaf",
            "settled.group AS settled_group",
            f"ceil((size - settled.size) / {BLOCK_ROWS}) AS open_blocks",
            f"ceil(settled.size / {BLOCK_ROWS}) AS settled_blocks",
        )
    )
    is_settled = "group = settled_group"
    key_hash = "xxhash64(key)"
    block = f"if({is_settled}, open_blocks + pmod({key_hash}, settled_blocks), pmod({key_hash}, open_blocks))"
    n_tiles = f"open_blocks + if({is_settled}, 0, settled_blocks)"
    return (
        join_sizes(members, large_leaves, "leaf")
        .fillna({"open_blocks": 1, "settled_blocks": 0})
        .where("open_blocks > 0")
        .selectExpr(
            *members.columns,
            f"{block} AS block",
            f"explode(sequence(0, {n_tiles} - 1))",
        )
        .selectExpr(
            "* EXCEPT (col)",
            "least(block, col) AS first",
            "greatest(block, col) second",
        )
    )


def _find_new_links(tile: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's linked pairs, excluding pairs handled by another leaf."""
    blocks = tile["block"].to_numpy()
    unit_vectors = normalize_rows(as_matrix(tile["vector"]))
    first = tile["first"][0].as_py()
    second = tile["second"][0].as_py()
    left = np.flatnonzero(blocks == first)
    right = np.flatnonzero(blocks == second)
    is_linked = unit_vectors[left] @ unit_vectors[right].T >= threshold
    a, b = np.nonzero(np.triu(is_linked, 1) if first == second else is_linked)
    a, b = left[a], right[b]

    prior_leaves = to_single_array(tile["settled_in"])
    lengths = prior_leaves.value_lengths().to_numpy()
    row, pos = expand_group_indices(lengths)
    leaf_codes = np.zeros((len(tile), lengths.max()), np.int64)
    leaf_codes[row, pos] = (
        1 + np.unique(prior_leaves.flatten().to_numpy(), return_inverse=True)[1]
    )
    membership_keys = leaf_codes[row, pos] * len(tile) + row
    for codes in leaf_codes.T:
        is_new = (
            ~np.isin(codes[a] * len(tile) + b, membership_keys) if len(a) else slice(0)
        )
        a, b = a[is_new], b[is_new]
    return a, b
