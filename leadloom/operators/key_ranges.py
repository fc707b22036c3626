"""Cover a list of integer keys with a few ranges for predicate pushdown.

A broadcast join or Bloom filter drops rows only after they are read. Range predicates are pushed
down to the source: Parquet skips row groups, and a database uses its index. IDs increase over
time, so those from one campaign or daily load are clustered.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RANGES = 16
# Keys in a bucket are within 1% of each other, and all 64-bit keys fit in under 9,000 buckets.
_BUCKETS_PER_UNIT = 100

Range = tuple[int, int]


def key_bucket(key: Column) -> Column:
    """Return a log-scale bucket ID that groups nearby keys without needing their min and max."""
    value = key.cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_UNIT)


def compute_covering_ranges(
    ranges: Iterable[Range], max_ranges: int = MAX_RANGES
) -> list[Range]:
    """Merge disjoint inclusive `ranges` into at most `max_ranges`, splitting at the widest gaps."""
    ordered = sorted(ranges)
    if not ordered:
        return []
    gaps = [(ordered[i][0] - ordered[i - 1][1], i) for i in range(1, len(ordered))]
    splits = sorted(
        i for width, i in sorted(gaps, reverse=True)[: max_ranges - 1] if width > 1
    )
    return [
        (ordered[i][0], ordered[j - 1][1])
        for i, j in zip([0, *splits], [*splits, len(ordered)])
    ]


def within(key: Column, ranges: Sequence[Range]) -> Column:
    """Build a pushdown-compatible predicate that checks whether `key` is in any of `ranges`."""
    return reduce(
        or_, [key.between(lower, upper) for lower, upper in ranges], F.lit(False)
    )
