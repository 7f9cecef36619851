"""Broadcast and salted joins for data whose join keys may be heavily skewed."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rowcast.frames import create_local_dataframe, unique_column_name
from rowcast.functions.values import quoted

MAX_BROADCAST_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 64
MAX_HOT_KEYS = 4_096
MIN_ROWS_PER_SALT = 128


def fits_broadcast(n_rows: int, row_bytes: int) -> bool:
    """Return whether a table of the given size is within the broadcast threshold."""
    return n_rows * (row_bytes + ROW_OVERHEAD_BYTES) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, row_bytes: int) -> DataFrame:
    """Count a materialised table and hint a broadcast join if it fits, or sort-merge otherwise."""
    return (
        broadcast(table)
        if fits_broadcast(table.count(), row_bytes)
        else table.hint("merge")
    )


class HotKeys:
    """The most frequent join keys and the number of salt buckets for each.

    No salt bucket or unsalted key is expected to hold more than
    ``max(MIN_ROWS_PER_SALT, total rows / MAX_HOT_KEYS)`` rows.
    """

    def __init__(self, counted: DataFrame, key: Sequence[str], count: str = "count"):
        """``counted`` has one row per key, with its row count in the ``count`` column."""
        self._types = [
            field.dataType for field in counted.select(*key).schema.toNullable()
        ]
        top_keys = (
            counted.select(xxhash64(*key).alias("hash"), col(count).alias("n_rows"))
            .filter(col("n_rows") > MIN_ROWS_PER_SALT)
            .orderBy(desc("n_rows"))
            .take(MAX_HOT_KEYS)
        )
        bucket_size = max(
            MIN_ROWS_PER_SALT, sum(row.n_rows for row in top_keys) / MAX_HOT_KEYS
        )
        self._parts = [
            (key_hash, math.ceil(n / bucket_size))
            for key_hash, n in top_keys
            if n > bucket_size
        ]

    @staticmethod
    def of(rows: DataFrame, key: Sequence[str]) -> "HotKeys":
        """Find the hot keys by counting ``rows`` per key, including null keys."""
        return HotKeys(
            rows.groupBy(*key).agg(F.count("*").alias("_n_rows")), key, "_n_rows"
        )

    def join(
        self, rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to ``lookup`` with an inner, left, semi or anti join.

        Rows with a hot key are salted by a hash of their values, so the salt is deterministic
        across task retries. Only the lookup rows for hot keys are replicated.
        """
        if not self._parts:
            return rows.join(lookup, list(key), how)
        names = ("_key_hash", "_n_parts", "_salt")
        hash_col, n_salts_col, salt_col = (
            unique_column_name(name, rows, lookup) for name in names
        )
        hot_keys = create_local_dataframe(
            rows.sparkSession, self._parts, f"{hash_col} bigint, {n_salts_col} int"
        )
        # Cast first: equal numbers of different types match in a join but hash differently.
        key_hash = xxhash64(
            *[col(name).try_cast(dtype) for name, dtype in zip(key, self._types)]
        )

        def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
            joined = df.join(broadcast(hot_keys), key_hash == col(hash_col), "left")
            return joined.withColumn(salt_col, salt_expr).drop(hash_col, n_salts_col)

        n_salts = coalesce(n_salts_col, lit(1))
        hashable_cols = [
            name for name, dtype in rows.dtypes if not re.search("map<|variant", dtype)
        ]
        salted = add_salt(rows, pmod(F.hash(*map(quoted, hashable_cols)), n_salts))
        replicated = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
        return salted.join(replicated.hint("merge"), [*key, salt_col], how).drop(
            salt_col
        )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Find the hot keys in ``rows`` and join to ``lookup`` with those keys salted."""
    return HotKeys.of(rows, key).join(rows, lookup, key, how)


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    *,
    n_keys: int,
    row_bytes: int,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``rows`` to ``lookup``, which has at most ``n_keys`` rows of ``row_bytes`` each.

    The lookup is broadcast if it is within the threshold. Otherwise ``rows`` is shuffled once, with
    its hot keys salted whether or not they appear in the lookup. Pass a table of each key's
    ``count`` as ``counted`` to avoid an extra scan for hot keys. Streaming input is never salted,
    because its keys cannot be counted.
    """
    if fits_broadcast(n_keys, row_bytes):
        return rows.join(broadcast(lookup), list(key), "left")
    if rows.isStreaming:
        return rows.join(lookup, list(key), "left")
    hot_keys = HotKeys.of(rows, key) if counted is None else HotKeys(counted, key)
    return hot_keys.join(rows, lookup.hint("merge"), key, "left")
