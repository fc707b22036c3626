"""Convert reply trees into training conversations, one per selected root-to-leaf path.

Paths are traversed by pointer jumping, with each self-join doubling the stride, so a message at
depth d takes part in about 2 log2(d) joins regardless of the depth of other conversations. These
joins carry only ids and sums. Texts are read separately from the parent links and joined to the
selected paths in a single shuffle.

No task needs a whole conversation: for a very large one, turns and branches are numbered in slices,
texts are distributed across many tasks, and long paths are written in parts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm.chat_template import ChatTemplate
from leadloom.llm.columns import select_and_cast
from leadloom.operators.joins import lookup_join
from leadloom.operators.ordered import with_window_measures, row_number
from leadloom.operators.skew import hot_keys
from leadloom.workspace import materialize

PART_BYTES = 1 << 20
# Per-message overhead on top of role and text, which caps the turns per part even if all are empty.
_TURN_BYTES = 64

_PATH_COLUMNS = ("conv_id", "branch", "score", "n_turns")
# Hash and size, used in place of the text wherever its content is not needed.
_TEXT_METADATA_EXPRS = (
    "unhex(md5(text)) AS text_hash",
    "octet_length(text) AS text_bytes",
)


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert `(conv_id, turn, role, text)` rows to messages, each replying to the previous one.

    Null turns sort last, and ties are broken by role and then by the MD5 of the text. No rows are
    dropped. Rows with a null `conv_id` form one conversation. Each message also has `text_hash` and
    `text_bytes`, so reading only the parent links does not shuffle any text.
    """
    rows = select_and_cast(
        turns, conv_id="long", turn="long", role="string", text="string"
    )
    rows = rows.selectExpr("*", *_TEXT_METADATA_EXPRS)
    order_by = [F.isnull("turn"), "turn", "role", "text_hash"]
    numbered = with_window_measures(
        rows, ["conv_id"], order_by, message_id=row_number()
    )
    link_exprs = "message_id", "nullif(message_id - 1, 0) AS parent_id", "0D AS score"
    return numbered.selectExpr(
        "conv_id", *link_exprs, "role", "text", "text_hash", "text_bytes"
    )


def format_reply_chains(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Chain numbered turns with `as_reply_chains` and format them like `format_reply_trees`."""
    return _format_best_paths(as_reply_chains(turns), template, 1, part_bytes)


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int | None = 1,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format the top `branches` paths of each conversation, or all paths if `branches` is None.

    A message has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are ranked
    by mean score, then by length, then by smallest leaf id. Each path yields a row with `conv_id`,
    a 1-based `branch`, `score`, `message_ids`, the formatted `text`, and `loss_spans`: the `start`
    and `end` code point offsets of every message body with the template's trained role.

    A path larger than `part_bytes` is split at turn boundaries into rows of about that size, each a
    standalone formatted text. `turns_before` counts how many of its `n_turns` are in earlier rows.

    A null role or text is treated as empty, and a null or NaN score as 0. A message with a null or
    missing parent is a root. Messages in or below a cycle have no root and appear in no path. Rows
    with the same ids (compared null-safely) are deduplicated, keeping the highest score. Other
    columns are ignored, and an empty table yields no rows. `messages` is read more than once.
    """
    id_types = {"conv_id": "long", "message_id": "long", "parent_id": "long"}
    rows = select_and_cast(
        messages, **id_types, role="string", text="string", score="double"
    )
    return _format_best_paths(
        rows.selectExpr("*", *_TEXT_METADATA_EXPRS), template, branches, part_bytes
    )


def _format_best_paths(
    rows: DataFrame, template: ChatTemplate, branches: int | None, part_bytes: int
) -> DataFrame:
    if part_bytes < 1:
        raise ValueError("A part must hold at least one byte.")
    nodes = materialize(_build_nodes(rows))
    strides, resolved = _find_ancestors(nodes)
    paths = _rank_paths(nodes, resolved)
    top_paths = paths if branches is None else paths.where(F.col("branch") <= branches)
    part_expr = f"bytes_after div {part_bytes} AS part"
    turns = (
        _members(materialize(top_paths), strides)
        .join(nodes.select("node", "message_id", "role", "text_hash"), "node")
        .selectExpr(
            *_PATH_COLUMNS, part_expr, "depth", "message_id", "role", "text_hash"
        )
    )
    return _format_turns(
        materialize(turns), rows.select("conv_id", "text_hash", "text"), template
    )


def _build_nodes(rows: DataFrame) -> DataFrame:
    """Deduplicate messages, drop their text, and add the composite keys `node` and `parent`."""

    def node_key(id_col: str) -> Column:
        return F.format_string("%s/%s", "conv_id", id_col)

    order_by = F.desc("score"), "parent_id", "role", "text_hash"
    dedup_window = Window.partitionBy("conv_id", "message_id").orderBy(*order_by)
    return (
        rows.fillna({"role": "", "score": 0.0})
        .withColumn("size", F.expr(f"{_TURN_BYTES}L + octet_length(role) + text_bytes"))
        .withColumn("version", F.row_number().over(dedup_window))
        .where("version = 1")
        .withColumn("node", node_key("message_id"))
        .withColumn(
            "parent", F.when(F.col("parent_id").isNotNull(), node_key("parent_id"))
        )
        .drop("text", "text_bytes", "version", "parent_id")
    )


def _find_ancestors(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return the ancestor table for each stride, and the nodes that resolve to a root.

    Stride i holds the nodes with an ancestor 2^i levels `above` them. `depth`, `total` and `size`
    are the count, total score and bytes of the messages from just below that ancestor (or from the
    root) down to the node. A resolved node stays in the joins only while other nodes point to it.
    If an iteration resolves no nodes, all remaining nodes are in or below a cycle.
    """
    pointers = nodes.selectExpr(
        "node", "parent AS above", "1L AS depth", "score AS total", "size"
    )
    sums = [
        f"{name} + coalesce(upper.{name}, 0) AS {name}"
        for name in ("depth", "total", "size")
    ]
    strides = []
    resolved = [pointers.where("above IS NULL")]
    prev_n_pending = None
    pending = pointers.where("above IS NOT NULL")
    while (n_pending := pending.count()) not in (0, prev_n_pending):
        strides.append(pending)
        ancestors = pointers.selectExpr(
            "node AS above", "struct(above, depth, total, size) AS upper"
        )
        joined = materialize(lookup_join(pending, ancestors, "above"))
        advanced = joined.selectExpr("node", "upper.above", *sums)
        with_resolved_ancestor = joined.where(
            "upper IS NOT NULL AND upper.above IS NULL"
        )
        pointers = advanced.union(
            with_resolved_ancestor.selectExpr("above AS node", "upper.*").distinct()
        )
        resolved.append(advanced.where("above IS NULL"))
        pending = advanced.where("above IS NOT NULL")
        prev_n_pending = n_pending
    return strides, reduce(DataFrame.union, resolved)


def _rank_paths(nodes: DataFrame, resolved: DataFrame) -> DataFrame:
    """Rank each conversation's paths, returning one row per path with its leaf `node`."""
    parents = nodes.where("parent IS NOT NULL").selectExpr("parent AS node").distinct()
    leaves = nodes.select("node", "conv_id", "message_id").join(
        parents, "node", "left_anti"
    )
    path_stats = resolved.selectExpr(
        "node", "total / depth AS score", "depth AS n_turns"
    )
    scored = materialize(leaves.join(path_stats, "node"))
    order_by = [-F.col("score"), -F.col("n_turns"), "message_id"]
    return with_window_measures(
        scored, ["conv_id"], order_by, branch=row_number()
    ).select(*_PATH_COLUMNS, "node")


def _members(paths: DataFrame, strides: list[DataFrame]) -> DataFrame:
    """Expand each path into one row per `node`, with its `depth` and `bytes_after`.

    Expansion starts at the leaf with the longest stride that fits in the path. Each shorter stride
    adds the nodes halfway between those found so far.
    """
    leaves = paths.selectExpr("*", "n_turns AS depth", "0L AS bytes_after")
    path_nodes = leaves.limit(0)
    for power, stride in reversed(list(enumerate(strides))):
        step = 2**power
        ancestor_exprs = f"above, depth - {step}, bytes_after + size"
        stack_expr = f"stack(2, node, depth, bytes_after, {ancestor_exprs}) AS (node, depth, bytes_after)"
        path_nodes = (
            path_nodes.union(leaves.where(F.col("depth").between(step + 1, 2 * step)))
            .join(stride.select("node", "above", "size"), "node", "left")
            .selectExpr(*_PATH_COLUMNS, stack_expr)
            .where("depth > 0")
        )
    return path_nodes.union(leaves.where("depth = 1"))


def _format_turns(
    turns: DataFrame, texts: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Attach the texts to `turns` and render them with the chat template.

    A conversation's turns and texts are shuffled to one partition, so later steps only need to
    sort. Conversations too large for that (hot keys) are joined and then repartitioned by part.
    """
    combined = turns.unionByName(texts, allowMissingColumns=True)
    hot_conv_ids = hot_keys(combined, "conv_id")
    is_hot = hot_conv_ids.parts_of(F.col("conv_id")) > 1
    text_window = Window.partitionBy("conv_id", "text_hash").orderBy("depth")
    colocated = (
        combined.where(~is_hot)
        .repartition("conv_id")
        .withColumn("text", F.first("text").over(text_window))
        .where("depth IS NOT NULL")
    )
    if not hot_conv_ids:
        return _render_template(colocated, template)
    distinct_texts = texts.where(is_hot).drop("conv_id").distinct()
    joined = lookup_join(turns.where(is_hot), distinct_texts, "text_hash")
    repartitioned = joined.repartition("conv_id", "branch", "part")
    return _render_template(colocated, template).union(
        _render_template(repartitioned, template)
    )


def _render_template(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    turn_text = F.concat(
        template.header(F.col("role")), "body", F.lit(template.closing)
    )
    running_length = F.sum(F.length("turn")).over(
        Window.partitionBy(*_PATH_COLUMNS, "part").orderBy("depth")
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return (
        turns.withColumn("body", template.escape(F.col("text")))
        .withColumn("turn", turn_text)
        .withColumn("end", running_length - len(template.closing))
        .withColumn("span", F.when(F.col("role") == template.trained_role, span))
        .groupBy(*_PATH_COLUMNS, "part")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(depth, message_id, turn, span))) AS turns"
            )
        )
        .select(
            *_PATH_COLUMNS,
            F.expr("turns[0].depth - 1 AS turns_before"),
            F.col("turns.message_id").alias("message_ids"),
            F.array_join("turns.turn", "").alias("text"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )
