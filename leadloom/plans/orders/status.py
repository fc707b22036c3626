"""Qualifying orders and buyer classification by phone.

Product rank is not a purchase count. It is the alphabetical position of an order's product group
among all groups purchased by that phone, with nulls last. For example, buying Tutor and then
Babi gives rank 1, while Babi and then Tutor gives rank 2. Routing uses this rank;
`compare_buyer_types` shows where using the distinct group count would route differently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import latest_first_sort_keys
from leadloom.functions.recency import id_of_recency, recency
from leadloom.functions.rules import buyer_type
from leadloom.operators.key_filter import KeyFilter
from leadloom.operators.ordered import (
    with_window_measures,
    key_distinct_values,
    row_number,
)
from leadloom.settings import EXCLUDED_PACKAGE_TEXT

# Maximum number of product groups for which purchases are tracked in a bitmask instead of a set.
MAX_NUMBERED_GROUPS = 1024


def qualifying_orders(
    purchases: DataFrame,
    packages: DataFrame,
    excluded_text: str = EXCLUDED_PACKAGE_TEXT,
) -> DataFrame:
    """Join paid orders to active packages whose name does not contain `excluded_text`."""
    eligible_packages = packages.where("category_status = 1").where(
        ~F.col("package_name").contains(excluded_text)
    )
    return purchases.where("price > 0").join(eligible_packages, "package_id")


def product_rank() -> Column:
    """Return the rank of `product_group` against the phone's distinct non-null `groups`."""
    preceding_groups = (
        "filter(groups, other -> product_group IS NULL OR other < product_group)"
    )
    return F.expr(f"size({preceding_groups}) + 1L AS product_rank")


def summarize_buyers(orders: DataFrame) -> DataFrame:
    """Return each phone's latest order with its group and rank, plus order and group counts.

    An order with a null date counts as the latest. This also works for streaming: it is a single
    aggregation whose state is bounded by the product groups and stays valid when they change.
    """
    order_struct = F.struct(
        *latest_first_sort_keys("order_date", "order_id"), "order_id", "product_group"
    )
    return (
        orders.where("phone IS NOT NULL")
        .groupBy("phone")
        .agg(
            F.min(order_struct).alias("latest"),
            F.expr("collect_set(product_group) AS groups"),
            F.expr("any(product_group IS NULL) AS ungrouped"),
            F.expr("count(*) AS orders"),
        )
        .select("*", "latest.order_id", "latest.product_group")
        .select(
            "phone",
            "order_id",
            product_rank(),
            "product_group",
            "orders",
            F.expr("size(groups) + bigint(ungrouped) AS product_groups"),
        )
    )


def purchase_status(
    purchases: DataFrame,
    packages: DataFrame,
    excluded_text: str = EXCLUDED_PACKAGE_TEXT,
    phones: KeyFilter | DataFrame | None = None,
    count_groups: bool = False,
) -> DataFrame:
    """Return the group and rank of each phone's latest order, optionally limited to `phones`.

    If `count_groups` is set, the rank is replaced by the phone's distinct product group count.
    """
    phone_filter = KeyFilter.of(phones, "phone")
    group_rows = (
        packages.select("product_group")
        .dropna()
        .distinct()
        .take(MAX_NUMBERED_GROUPS + 1)
    )
    if len(group_rows) > MAX_NUMBERED_GROUPS:
        orders = qualifying_orders(purchases, packages, excluded_text)
        buyers = summarize_buyers(phone_filter.filter_input(orders))
    else:
        groups = F.lit([*sorted(row[0] for row in group_rows), None]).cast(
            "array<string>"
        )
        group_index = F.coalesce(
            F.array_position(groups, F.col("product_group")) - 1, F.lit(len(group_rows))
        )
        indexed_packages = packages.withColumn("group_no", group_index.cast("int"))
        orders = phone_filter.filter_input(
            qualifying_orders(purchases, indexed_packages, excluded_text)
        )
        buyers = _summarize_buyers_with_bitmask(orders, len(group_rows) + 1)
        buyers = buyers.withColumn("product_group", F.get(groups, "group_no"))
    rank = F.col("product_groups" if count_groups else "product_rank").alias(
        "product_rank"
    )
    return phone_filter.filter_result(
        buyers.select("phone", "order_id", rank, "product_group")
    )


def _summarize_buyers_with_bitmask(orders: DataFrame, num_groups: int) -> DataFrame:
    """Compute a hash-aggregated variant of `summarize_buyers` using an alphabetical `group_no`.

    Purchased groups form a bitmask. A group's rank counts the set bits up to and including its own.
    """
    word_indices = range(-(-num_groups // 64))
    bitmask_aggs = [
        f"bit_or(if(group_no div 64 = {i}, shiftleft(1L, group_no), 0)) b{i}"
        for i in word_indices
    ]
    shifts = [f"greatest({64 * i + 63} - group_no, 0)" for i in word_indices]
    prefix_counts = [
        f"if({shifts[i]} < 64, bit_count(shiftleft(b{i}, {shifts[i]})), 0)"
        for i in word_indices
    ]
    latest_aggs = ["max_by(group_no, recency) AS group_no", "max(recency) AS recency"]
    return (
        orders.where("phone IS NOT NULL")
        .withColumn("recency", recency("order_date", "order_id"))
        .groupBy("phone")
        .agg(*map(F.expr, latest_aggs + bitmask_aggs))
        .select(
            "phone",
            id_of_recency("recency").alias("order_id"),
            "group_no",
            F.expr(f"bigint({' + '.join(prefix_counts)}) AS product_rank"),
            F.expr(
                f"bigint({' + '.join(f'bit_count(b{i})' for i in word_indices)}) AS product_groups"
            ),
        )
    )


def compare_buyer_types(orders: DataFrame) -> DataFrame:
    """Compare each phone's buyer type by product group count with its rank-based type."""
    return (
        summarize_buyers(orders)
        .select(
            "phone",
            "product_groups",
            buyer_type("product_groups").alias("buyer_type"),
            buyer_type("product_rank").alias("ranked_buyer_type"),
        )
        .withColumn("differs", F.expr("buyer_type <> ranked_buyer_type"))
    )


def rank_orders(orders: DataFrame) -> DataFrame:
    """Add each order's month number, product rank and recency rank; null phones rank together."""
    ranked = with_window_measures(
        orders,
        ["phone"],
        latest_first_sort_keys("order_date", "order_id"),
        groups=key_distinct_values(F.col("product_group")),
        recency_rank=row_number(),
    )
    month = F.month("order_date").alias("order_month")
    return ranked.select(*orders.columns, month, product_rank(), "recency_rank")
