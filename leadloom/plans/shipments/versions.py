"""Deduplicate shipments to their current versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IS_PAID = "freeze_price > 0"

# A shipment's current version is the one that sorts highest by these columns. Nulls sort lowest.
VERSION_ORDER = (
    "shipment_modified_date",
    "table_source",
    "freeze_price",
    "current_order_date",
    "order_id",
    "campaign_id",
    "phone",
)


def split_frozen_and_today(shipments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split shipments into the frozen history and rows from all other sources."""
    return shipments.where("table_source = 'FREEZE'"), shipments.where(
        "table_source <> 'FREEZE'"
    )


def current_versions(shipments: DataFrame) -> DataFrame:
    """Deduplicate by shipment id, keeping the full row of the current version.

    Columns outside `VERSION_ORDER` act as tiebreakers, so merging versions is order-independent
    and idempotent.
    """
    tiebreaker_cols = [
        name
        for name in shipments.columns
        if name not in ("shipment_id", *VERSION_ORDER)
    ]
    versions = _max_row_per_shipment(
        shipments, [*VERSION_ORDER, *tiebreaker_cols], "version"
    )
    return versions.select("shipment_id", "version.*").selectExpr(*shipments.columns)


def paid_current_versions(shipments: DataFrame, *extra_cols: str) -> DataFrame:
    """Return current versions that are paid, with the id, `VERSION_ORDER` and `extra_cols`."""
    return current_versions(
        shipments.select("shipment_id", *VERSION_ORDER, *extra_cols)
    ).where(IS_PAID)


def classify_pending_changes(frozen_df: DataFrame, today_df: DataFrame) -> DataFrame:
    """Classify each of today's shipments by how merging it would change the frozen history.

    `change` is `new`, `stale` (the frozen version is kept), `updated` or `unchanged`.
    `changed_columns` lists the differing columns; `revenue_change` is the change in paid revenue.
    """
    compared_cols = VERSION_ORDER[2:]
    diff_exprs = ", ".join(
        f"if(new.{name} <=> old.{name}, NULL, '{name}')" for name in compared_cols
    )
    change_expr = """CASE
        WHEN old IS NULL THEN 'new'
        WHEN new < old THEN 'stale'
        WHEN size(changed_columns) > 0 THEN 'updated'
        ELSE 'unchanged'
    END AS change"""
    revenue_delta = (
        "greatest(greatest(new, old).freeze_price, 0) - greatest(old.freeze_price, 0)"
    )
    return (
        _max_row_per_shipment(today_df, VERSION_ORDER, "new")
        .join(
            _max_row_per_shipment(frozen_df, VERSION_ORDER, "old"),
            "shipment_id",
            "left",
        )
        .selectExpr(
            "*",
            f"nvl2(old, array_compact(array({diff_exprs})), array()) changed_columns",
        )
        .selectExpr(
            "shipment_id",
            change_expr,
            "changed_columns",
            f"{revenue_delta} AS revenue_change",
        )
    )


def _max_row_per_shipment(
    shipments: DataFrame, columns: Sequence[str], alias: str
) -> DataFrame:
    """Return the maximum row per shipment id, ordered by `columns`, as a struct named `alias`."""
    by_id = shipments.where("shipment_id IS NOT NULL").groupBy("shipment_id")
    return by_id.agg(F.expr(f"max(struct({', '.join(columns)})) AS {alias}"))
