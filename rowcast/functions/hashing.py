"""Deterministic pseudo-random numbers derived from row keys, independent of partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

from rowcast.functions.values import quoted

N_BUCKETS = 10_000


def hash_bucket(key_cols: Sequence[str], seed: int) -> Column:
    """Return a bucket in [0, 9999]: the first 8 MD5 hex digits of ``seed:key``, modulo 10,000.

    MD5 is available in every database, so other tools can reproduce a split.
    """
    text = f"concat_ws(':', '{seed}', {', '.join(f'string({quoted(name)})' for name in key_cols)})"
    return expr(f"int(bigint(conv(left(md5({text}), 8), 16, 10)) % {N_BUCKETS})")


def hash_fraction(*key_cols: Column | str, seed: int) -> Column:
    """Hash the key columns to a double uniformly distributed over [0, 1)."""
    return shiftrightunsigned(xxhash64(*key_cols, lit(seed)), 11) / float(2**53)
