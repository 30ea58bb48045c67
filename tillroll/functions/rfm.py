"""RFM scoring expressions: quartile buckets of rank and segment names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment names, tested in this order; the first rule that holds names the customer.
BEST = "Best Customers"
LOYAL = "Loyal Customers"
BIG_SPENDERS = "Big Spenders"
AT_RISK = "At Risk"
NEEDS_ATTENTION = "Needs Attention"
OTHERS = "Others"
SEGMENTS = (BEST, LOYAL, BIG_SPENDERS, AT_RISK, NEEDS_ATTENTION, OTHERS)


def quartile_edges(n: int) -> list[int]:
    """Last rank of quartile buckets 1, 2 and 3 for ``n`` ranked customers.

    A rank r is in the smallest bucket k with r <= 1 + k(n-1)/4, so bucket k
    ends at floor(1 + k(n-1)/4). For n = 7 the buckets run 1 1 2 2 3 4 4.
    """
    return [1 + (k * (n - 1)) // 4 for k in (1, 2, 3)]


def quartile_bucket(rank: Column, n: Column) -> Column:
    """Bucket 1..4 of a 1-based rank among ``n`` (n >= 2): smallest k with rank <= 1 + k(n-1)/4."""
    return F.greatest(F.lit(1), F.ceil((F.lit(4) * (rank - 1)) / (n - 1))).cast("int")


def segment_name(r: Column, f: Column, m: Column) -> Column:
    """Segment from R, F and M scores (1..4)."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), BEST)
        .when((r >= 3) & (f >= 3), LOYAL)
        .when((r >= 3) & (m >= 3), BIG_SPENDERS)
        .when((r <= 2) & (f <= 2), AT_RISK)
        .when(r <= 2, NEEDS_ATTENTION)
        .otherwise(OTHERS)
    )


def rfm_code(r: Column, f: Column, m: Column) -> Column:
    """The three scores as digits, for example ``444``."""
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))
