"""As-of joins: look up the events for a key before or after a given timestamp.

A range join would pair every probe row with every event for its key. Instead, probes and events are
combined into one timeline per key and scanned once, so the cost scales with the row count
regardless of key skew. Every row must have a timestamp. Null keys never match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.operators.ordered import (
    WindowMeasure,
    with_window_measures,
    last_seen,
    next_non_null,
)


def asof_backward(df: DataFrame, key: str, time: str, event_col: str) -> DataFrame:
    """Return the rows with a null `event_col`, filled from the last event at or before each row.

    Timestamp ties are broken by the largest event value.
    """
    is_probe = F.col(event_col).isNull()
    return _read(
        df,
        is_probe,
        key,
        [time, is_probe, event_col],
        {event_col: last_seen(F.col(event_col))},
    )


def asof_forward(df: DataFrame, key: str, time: str, event_col: str) -> DataFrame:
    """Return the rows with a null `event_col`, filled from the first event at or after each row.

    Timestamp ties are broken by the smallest event value.
    """
    return _read(
        df,
        F.col(event_col).isNull(),
        key,
        [time, event_col],
        {event_col: next_non_null(event_col)},
    )


def with_event_measures(
    probes: DataFrame, events: DataFrame, key: str, time: str, **measures: WindowMeasure
) -> DataFrame:
    """Add window `measures` over `events` to `probes`. The inputs must share only `key` and `time`.

    A probe sorts before events with the same timestamp, so running measures see strictly earlier
    events and `next_non_null` sees events at or after it. The windows also include the probe rows,
    where the event columns are null.
    """
    timeline = probes.withColumn("_probe", F.lit(True)).unionByName(
        events.withColumn("_probe", F.lit(False)), allowMissingColumns=True
    )
    windowed_df = _read(
        timeline, F.col("_probe"), key, [time, ~F.col("_probe")], measures
    )
    return windowed_df.select(*probes.columns, *measures)


def _read(
    df: DataFrame,
    is_probe: Column,
    key: str,
    order_by: list[Column | str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    timeline = df.withColumn("_probe", is_probe).where(f"_probe OR {key} IS NOT NULL")
    # The hash tiebreaker allows a hot key to be split even when many of its rows share a timestamp.
    windowed_df = with_window_measures(
        timeline, [key], [*order_by, F.xxhash64(*df.columns)], **measures
    )
    return windowed_df.where("_probe").drop("_probe")
