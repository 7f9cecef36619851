"""Partition rows into shards of similar byte size with a k-d tree, using DataFrame operations.

Each shard covers a bounding box over the metadata dimensions, so a reader filtering on them (for
long documents, say) can skip most shards. Each tree node represents a range of shards and is split
along its widest dimension at the weighted median: the point that divides its bytes in the same
ratio as its shards. All nodes in a level are split together, and medians are found by iterative
histogram refinement, so rows are neither sorted nor shuffled until the tree is complete.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    expr,
    floor,
    get,
    greatest,
    lit,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rowcast.functions.values import array_literal, quoted
from rowcast.operators.lookups import fits_broadcast
from rowcast.storage import stored

# Sort key layout, from high to low bits: grid cell along the dimension, group hash, row hash.
CELL_BITS, GROUP_BITS, ROW_BITS = 20, 22, 20
HISTOGRAM_BITS = 12
# A group at a median is split only if it exceeds both the largest row and this fraction of a shard.
GROUP_SHARE = 0.02
SORT_BYTES = 64 * 2**20
# Buckets ("pieces") are hash-partitioned, so each task needs many of them to avoid skew.
PIECES_PER_TASK = 32


@dataclass(frozen=True)
class _Split:
    """A node split: keys up to ``high`` keep their shard, and the rest move to shard ``middle``.

    During the search, ``wanted`` is the median's byte offset within the key range ``[low, high]``.
    """

    dimension: int
    middle: int
    low: int
    high: int
    wanted: float

    @property
    def in_one_group(self) -> bool:
        return self.low >> ROW_BITS == self.high >> ROW_BITS

    @property
    def shift(self) -> int:
        """Number of low-order key bits to drop when binning the next histogram."""
        min_shift = 0 if self.in_one_group else ROW_BITS
        return max(min_shift, (self.high - self.low).bit_length() - HISTOGRAM_BITS)


def assign_kd_shards(
    rows: DataFrame,
    dimensions: Sequence[Column],
    *,
    size: Column,
    identity: Column,
    group: Column | None = None,
    n_shards: int | None = None,
    target_bytes: int = 2**30,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing any input columns with those names.

    ``n_shards`` defaults to the fewest shards that keep the mean size within ``target_bytes``.
    Shard sizes deviate from the mean by about the largest row or ``GROUP_SHARE`` of a shard,
    whichever is greater. With fewer rows than shards, some shards are empty. ``slot`` is a row's
    zero-based position within its shard, in a deterministic pseudorandom order.

    ``dimensions`` are numeric and min-max scaled over all rows; null and non-finite values map to
    the minimum. A null or negative size counts as 0. Rows with the same ``group`` and dimensions
    share a shard unless the group is too large, in which case it is split by ``identity``. Rows
    that also have the same identity always share a shard. Empty input gives an empty result.
    """
    axes = [f"x{index}" for index in range(len(dimensions))]
    group = identity if group is None else group
    annotated_rows = rows.select(
        struct("*").alias("row"),
        greatest(size.cast("bigint"), lit(0)).alias("size"),
        xxhash64(group).alias("group_hash"),
        xxhash64(group, identity).alias("row_hash"),
        *[
            _finite_or_null(dimension).alias(axis)
            for dimension, axis in zip(dimensions, axes)
        ],
    )
    points = stored(annotated_rows.drop("row"), "points")
    extents = [array(F.min(axis), F.max(axis)) for axis in axes]
    total_bytes, max_row_bytes, *extents = points.agg(
        F.sum("size"), F.max("size"), *extents
    ).first()
    n_shards = n_shards or math.ceil((total_bytes or 1) / target_bytes)
    shard_bytes = (total_bytes or 1) / n_shards
    max_group_bytes = max(max_row_bytes or 0, GROUP_SHARE * shard_bytes)

    keys = array(*map(_sort_key, axes, extents))
    points, bounds, levels = points.withColumn("keys", keys), [0, n_shards], []
    while ends := {
        start: end for start, end in zip(bounds, bounds[1:]) if end - start > 1
    }:
        assigned = _assign_tree_nodes(points, levels)
        levels.append(
            _refine_median_splits(
                assigned,
                _init_widest_axis_splits(assigned, ends, len(axes)),
                max_row_bytes,
                max_group_bytes,
            )
        )
        bounds = sorted(bounds + [(start + end) // 2 for start, end in ends.items()])
    points = _assign_tree_nodes(points, levels)
    annotated_rows = _assign_tree_nodes(annotated_rows.withColumn("keys", keys), levels)

    added_cols = ["size", "shard", "slot"]
    passthrough_cols = [
        f"row.{quoted(name)}" for name in rows.columns if name.lower() not in added_cols
    ]
    return _with_slots(annotated_rows, points, n_shards, shard_bytes).select(
        *passthrough_cols, *added_cols
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_kd_shards`` output to a new directory as Parquet, partitioned by shard."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _finite_or_null(value: Column) -> Column:
    return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _sort_key(axis: str, extent: Sequence[float | None]) -> Column:
    # Halve the bounds first so that high - low cannot overflow for extreme doubles.
    low, high = ((bound or 0.0) / 2 for bound in extent)
    fraction = zeroifnull(try_divide(col(axis) / 2 - low, lit(high - low)))
    return (
        shiftleft(floor(fraction * (2**CELL_BITS - 1)), GROUP_BITS + ROW_BITS)
        + shiftleft(shiftrightunsigned("group_hash", 64 - GROUP_BITS), ROW_BITS)
        + pmod("row_hash", lit(2**ROW_BITS))
    )


def _init_widest_axis_splits(
    points: DataFrame, ends: Mapping[int, int], n_axes: int
) -> dict[int, _Split]:
    """Initialise a split along the widest axis of each node.

    ``ends`` maps each node's first shard, which identifies the node, to its exclusive end shard.
    """
    keys = [col("keys")[axis] for axis in range(n_axes)]
    node_stats = points.groupBy("shard").agg(
        F.sum("size"), array(*map(F.min, keys)), array(*map(F.max, keys))
    )
    splits = {}
    for start, n_bytes, lows, highs in node_stats.collect():
        if start in ends:
            widest_axis = max(range(n_axes), key=lambda axis: highs[axis] - lows[axis])
            middle = (start + ends[start]) // 2
            median_offset = n_bytes * (middle - start) / (ends[start] - start)
            splits[start] = _Split(
                widest_axis,
                middle,
                lows[widest_axis],
                highs[widest_axis],
                median_offset,
            )
    return splits


def _refine_median_splits(
    points: DataFrame,
    pending: Mapping[int, _Split],
    max_row_bytes: int,
    max_group_bytes: float,
) -> dict[int, _Split]:
    """Narrow each split's range to one key, one small group or at most ``max_row_bytes``."""
    converged = {}
    while pending:
        next_pending = {}
        for start, low, high, bytes_before, n_bytes in _find_median_bins(
            points, pending
        ):
            median_offset = pending[start].wanted - bytes_before
            split = replace(pending[start], low=low, high=high, wanted=median_offset)
            if low == high or n_bytes <= (
                max_group_bytes if split.in_one_group else max_row_bytes
            ):
                converged[start] = (
                    split
                    if 2 * median_offset >= n_bytes
                    else replace(split, high=low - 1)
                )
            else:
                next_pending[start] = split
        pending = next_pending
    return converged


def _find_median_bins(points: DataFrame, pending: Mapping[int, _Split]) -> list[Row]:
    """Return the key range, byte offset and byte size of each node's median histogram bin."""
    split_lookup = array_literal(
        _index_splits_by_node(pending, ["dimension", "low", "high", "shift", "wanted"]),
        "array<struct<dimension: int, low: bigint, high: bigint, shift: int, wanted: double>>",
    )
    key = expr("keys[node.dimension]")
    bin_window = Window.partitionBy("shard").orderBy("bin")
    return (
        points.withColumn("node", get(split_lookup, "shard"))
        .withColumn("key", when(key.between(col("node.low"), col("node.high")), key))
        .groupBy("shard", "node.wanted", expr("shiftright(key, node.shift) AS bin"))
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("n_bytes"),
        )
        .filter("low IS NOT NULL")
        .withColumn("before", F.sum("n_bytes").over(bin_window) - col("n_bytes"))
        .filter("before <= wanted AND wanted < before + n_bytes")
        .select("shard", "low", "high", "before", "n_bytes")
        .collect()
    )


def _assign_tree_nodes(
    points: DataFrame, levels: Sequence[Mapping[int, _Split]]
) -> DataFrame:
    """Traverse the given tree levels for each point and add the node it reaches as ``shard``."""
    tree = array_literal(
        [
            _index_splits_by_node(splits, ["dimension", "high", "middle"])
            for splits in levels
        ],
        "array<array<struct<dimension: int, high: bigint, middle: int>>>",
    )

    def descend(shard: Column, level: Column) -> Column:
        node = get(level, shard)
        goes_right = col("keys")[node["dimension"]] > node["high"]
        return when(goes_right, node["middle"]).otherwise(shard)

    return points.withColumn("shard", zeroifnull(aggregate(tree, lit(0), descend)))


def _index_splits_by_node(
    splits: Mapping[int, _Split], fields: Sequence[str]
) -> list[dict | None]:
    """Return the given fields of each split in a list indexed by the node's first shard."""
    splits_by_node = [None] * (max(splits, default=0) + 1)
    for start, split in splits.items():
        splits_by_node[start] = {field: getattr(split, field) for field in fields}
    return splits_by_node


def _with_slots(
    rows: DataFrame, points: DataFrame, n_shards: int, shard_bytes: float
) -> DataFrame:
    """Number each shard's rows in bounded-size buckets, so no task sorts an entire large shard."""
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = math.ceil(
        max(shard_bytes / SORT_BYTES, PIECES_PER_TASK * n_tasks / n_shards)
    )
    # Each bucket is a contiguous hash range, so slots do not depend on the number of buckets.
    bucket = shiftright(shiftright("row_hash", 32) * n_buckets + 2**31 * n_buckets, 32)
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("piece"))
    offsets = (
        points.groupBy("shard", bucket.alias("piece"))
        .count()
        .select("shard", "piece", (running_count - col("count")).alias("offset"))
    )
    if fits_broadcast(n_shards * n_buckets, row_bytes=24):
        offsets = broadcast(offsets)
    row_number = F.row_number().over(
        Window.partitionBy("shard", "piece").orderBy("row_hash")
    )
    bucketed = rows.withColumn("piece", bucket).join(offsets, ["shard", "piece"])
    return bucketed.withColumn("slot", col("offset") + row_number - 1)
