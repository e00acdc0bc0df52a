"""Fingerprints for comparing sets without collecting their members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, count, lit, struct, when, xxhash64


def set_fingerprint(member: Column) -> Column:
    """Aggregate a group's non-null members, which must be distinct, into a count and a 128-bit hash.

    The hash is order-independent and partially aggregated before the shuffle, so a set of any size reduces to one row.
    """
    low, high = (
        when(member.isNotNull(), xxhash64(lit(seed), member)) for seed in (1, 2)
    )
    return struct(
        count(member).alias("size"),
        bit_xor(low).alias("low"),
        bit_xor(high).alias("high"),
    )
