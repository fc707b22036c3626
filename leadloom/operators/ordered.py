"""Skew-resistant window functions.

A Spark window sorts all rows of a key in one task. This module range-partitions each hot key into
consecutive slices and runs the window per slice. Cross-slice state, such as the number of
preceding rows, is aggregated to one row per slice and joined back. All other keys have a single
slice, so most of the data is still shuffled only once.
"""

from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadloom.operators.skew import (
    NO_HOT_KEYS,
    hot_keys_in_sample,
    rows_per_task,
    get_sample_fraction,
)
from leadloom.workspace import materialize

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four steps so it can be computed per slice."""

    # Evaluates the function within a single slice.
    within: Callable[[WindowSpec], Column]
    # Aggregates a slice into a summary, given each row's sort key.
    summary: Callable[[Column], Column]
    # Computes the other slices' contribution from the summaries and a window over them.
    across: Callable[[Column, WindowSpec], Column]
    # Merges the results of `within` and `across`; the latter may be null.
    combine: Callable[[Column, Column], Column]


def _add_offset(own: Column, others: Column) -> Column:
    return own + F.coalesce(others, F.lit(0))


def running_sum(value: Column) -> WindowMeasure:
    """Return the cumulative sum of a non-null `value`, including the current row."""
    return WindowMeasure(
        lambda rows: F.sum(value).over(rows.rowsBetween(_FIRST, 0)),
        lambda sort_key: F.sum(value),
        lambda sums, window: F.sum(sums).over(window.rowsBetween(_FIRST, -1)),
        _add_offset,
    )


def row_number() -> WindowMeasure:
    """Return the one-based row number within each key as a 64-bit integer."""
    return running_sum(F.lit(1))


def key_sum(value: Column) -> WindowMeasure:
    """Return the sum of a non-null integer `value` over all rows of each key."""
    return WindowMeasure(
        lambda rows: F.sum(value).over(rows.rowsBetween(_FIRST, _LAST)),
        lambda sort_key: F.sum(value),
        lambda sums, window: F.sum(sums).over(window.rowsBetween(_FIRST, _LAST)) - sums,
        _add_offset,
    )


def key_distinct_values(value: Column) -> WindowMeasure:
    """Return the distinct non-null values per key. Intended for low-cardinality columns."""
    return WindowMeasure(
        lambda rows: F.collect_set(value).over(rows.rowsBetween(_FIRST, _LAST)),
        lambda sort_key: F.collect_set(value),
        lambda sets, window: F.array_distinct(
            F.flatten(F.collect_set(sets).over(window.rowsBetween(_FIRST, _LAST)))
        ),
        lambda own, all_values: F.coalesce(all_values, own),
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return the previous row's `columns` as a struct, or null for a key's first row."""
    row = F.struct(*columns)
    return WindowMeasure(
        lambda rows: F.lag(row).over(rows),
        lambda sort_key: F.max_by(row, sort_key),
        lambda last_rows, window: F.lag(last_rows).over(window),
        F.coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return the next row's `columns` as a struct, or null for a key's last row."""
    row = F.struct(*columns)
    return WindowMeasure(
        lambda rows: F.lead(row).over(rows),
        lambda sort_key: F.min_by(row, sort_key),
        lambda first_rows, window: F.lead(first_rows).over(window),
        F.coalesce,
    )


def last_seen(value: Column) -> WindowMeasure:
    """Return the last non-null `value` up to and including the current row (forward fill)."""
    return WindowMeasure(
        lambda rows: F.last(value, ignorenulls=True).over(rows.rowsBetween(_FIRST, 0)),
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda values, window: F.last(values, ignorenulls=True).over(
            window.rowsBetween(_FIRST, -1)
        ),
        F.coalesce,
    )


def next_non_null(column: str) -> WindowMeasure:
    """Return the first non-null value of `column` after the current row."""
    value = F.col(column)
    # Unlike an unbounded following frame, `lead` runs in linear time in the key's row count.
    return WindowMeasure(
        lambda rows: F.expr(f"lead({column}) IGNORE NULLS").over(rows),
        lambda sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        lambda values, window: F.first(values, ignorenulls=True).over(
            window.rowsBetween(1, _LAST)
        ),
        F.coalesce,
    )


class KeyOrder:
    """A per-key sort order, with the range boundaries used to slice hot keys.

    `order_by` lists ascending sort keys, nulls first, that must uniquely order each key's rows.
    Null is treated as a regular key. If `keys` is empty, the whole table is one group.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ):
        self._keys = list(keys)
        self._order = [F.col(col) if isinstance(col, str) else col for col in order_by]
        # Hash collisions are harmless: colliding keys just share slice boundaries.
        self._key_hash = F.xxhash64(F.lit(0), *keys)
        sample = rows.sample(get_sample_fraction(rows.sparkSession), seed=0)
        sample = materialize(
            sample.select(
                self._key_hash.alias("_hash"), self._position().alias("position")
            )
        )
        self._hot = hot_keys_in_sample(sample, "_hash")
        self._cuts = self._sample_cuts(sample) if self._hot else None

    def measure(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add `measures` to the DataFrame this order was built from, or to a subset of it.

        The result may include a `_slice` column. Keep it to avoid another shuffle on later calls.
        """
        if not self._hot:
            window = Window.partitionBy(*self._keys or [self._key_hash]).orderBy(
                *self._order
            )
            return rows.withColumns(
                {name: spec.within(window) for name, spec in measures.items()}
            )

        sliced = rows if "_slice" in rows.columns else self._slice(rows)
        slice_keys = [*self._keys, "_slice"]
        window = Window.partitionBy(*slice_keys).orderBy(*self._order)
        cross_slice = self._carry(sliced, measures)
        combined = {
            name: spec.combine(F.col(name), F.col(f"_across_{name}"))
            for name, spec in measures.items()
        }
        return (
            sliced.withColumns(
                {name: spec.within(window) for name, spec in measures.items()}
            )
            .join(
                F.broadcast(cross_slice),
                F.struct(*slice_keys) == F.col("_slice_key"),
                "left",
            )
            .withColumns(combined)
            .drop(*cross_slice.columns)
        )

    def apart(self, rows: DataFrame) -> list[tuple[DataFrame, "KeyOrder"]]:
        """Split `rows` into `(DataFrame, KeyOrder)` pairs so only hot keys are sliced and joined.

        `measure` reads hot-key rows several times, so they are sliced once and materialized.
        """
        if not self._hot:
            return [(rows, self)]
        unsliced_order = copy(self)
        unsliced_order._hot, unsliced_order._cuts = NO_HOT_KEYS, None
        sliced = materialize(self._slice(rows.where(self._is_hot())))
        return [(rows.where(~self._is_hot()), unsliced_order), (sliced, self)]

    def _position(self) -> Column:
        return F.struct(*[col.alias(f"part{i}") for i, col in enumerate(self._order)])

    def _is_hot(self) -> Column:
        return self._key_hash.isin(list(self._hot.parts))

    def _sample_cuts(self, sample: DataFrame) -> DataFrame:
        """Pick slice boundaries from each hot key's sample quantiles, up to `MAX_PARTS` in all."""
        return materialize(
            sample.sample(
                rows_per_task(sample.sparkSession) / self._hot.part_rows, seed=1
            )
            .where(F.col("_hash").isin(list(self._hot.parts)))
            .groupBy("_hash")
            .agg(F.sort_array(F.collect_list("position")).alias("sampled"))
            .withColumn("parts", self._hot.parts_of(F.col("_hash")))
            .selectExpr(
                "_hash",
                "transform(sequence(1L, parts - 1),"
                " cut -> sampled[int(cut * size(sampled) div parts)]) AS _cuts",
            )
        )

    def _slice(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`, the count of boundaries at or before the row, by unrolled binary search."""
        sliced = rows.join(
            F.broadcast(self._cuts), self._key_hash == F.col("_hash"), "left"
        )
        sliced = sliced.withColumns({"_position": self._position(), "_slice": F.lit(0)})
        max_boundaries = max(self._hot.parts.values()) - 1
        for step in [1 << bit for bit in reversed(range(max_boundaries.bit_length()))]:
            condition = f"get(_cuts, _slice + {step - 1}) <= _position"
            sliced = sliced.withColumn(
                "_slice", F.expr(f"_slice + if({condition}, {step}, 0)")
            )
        return sliced.drop("_hash", "_cuts", "_position")

    def _carry(
        self, sliced: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute cross-slice state, with one row per hot-key slice (at most `MAX_PARTS` rows)."""
        window = Window.partitionBy(*self._keys or [self._key_hash]).orderBy("_slice")
        return (
            sliced.where(self._is_hot())
            .groupBy(*self._keys, "_slice")
            .agg(
                *[
                    spec.summary(self._position()).alias(name)
                    for name, spec in measures.items()
                ]
            )
            .select(
                F.struct(*self._keys, "_slice").alias("_slice_key"),
                *[
                    spec.across(F.col(name), window).alias(f"_across_{name}")
                    for name, spec in measures.items()
                ],
            )
        )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add window `measures`, partitioned by `keys` and sorted ascending by `order_by`.

    `rows` is read more than once, so materialize it first if it is expensive to compute.
    """
    return KeyOrder(rows, keys, order_by).measure(rows, **measures).drop("_slice")


def with_position(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add `position`, a one-based global row number sorted ascending by `order_by`."""
    return with_window_measures(rows, [], order_by, position=row_number())
