"""The user-item rating matrix and item-item correlations."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, pmod

from rowcast.functions.aggregates import clamp_correlation_sql
from rowcast.functions.vectors import flatten_struct_lists
from rowcast.operators.lookups import attach
from rowcast.operators.running import running_totals
from rowcast.storage import stored

ITEMS_PER_TILE = 512
MIN_USER_SHARDS = 16
# Maximum number of matrix cells or pairwise products that a task processes at a time.
MAX_CELLS = 1_000_000

_PAIR_COLUMNS = ["item_a", "item_b"]
# The statistics tracked per item pair, mapped to the aggregate function that merges each one.
_MERGE_AGGREGATES = (
    dict.fromkeys(["n", "a", "b", "aa", "bb", "ab"], "sum")
    | dict.fromkeys(["low_a", "low_b"], "min")
    | dict.fromkeys(["high_a", "high_b"], "max")
)


class ItemIndex:
    """A distributed mapping from each distinct ``item_id`` to its 0-based index, ascending."""

    def __init__(self, rows: DataFrame):
        items = stored(rows.select("item_id").distinct(), "items")
        ranked = running_totals(items, [], ["item_id"], {"place": lit(1)})
        self.table = ranked.selectExpr("item_id", "int(place - 1) AS position")
        self.size = items.count()

    def with_positions(self, rows: DataFrame) -> DataFrame:
        return attach(rows, self.table, ["item_id"], n_keys=self.size, row_bytes=16)


class RatingMatrix:
    """Summed ratings, with one row per ``user_id`` and one column per ``item_id``, ascending."""

    def __init__(self, ratings: DataFrame):
        self.items = ItemIndex(ratings)
        self._ratings = ratings

    def as_arrays(self) -> DataFrame:
        """Return ``user_id``, ``n_items`` rated and a dense ``ratings`` array (null if unrated)."""
        width = self.items.size
        step = max(1, MAX_CELLS // max(width, 1))

        def densify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                b.slice(i, step) for b in batches for i in range(0, b.num_rows, step)
            ):
                positions, totals = flatten_struct_lists(chunk["cells"])
                row_starts = pc.list_parent_indices(chunk["cells"]).to_numpy() * width
                flat_indices = row_starts + positions
                values = np.zeros(chunk.num_rows * width)
                is_null = np.ones(len(values), dtype=bool)
                values[flat_indices], is_null[flat_indices] = totals, False
                offsets = np.arange(chunk.num_rows + 1) * width
                ratings = pa.ListArray.from_arrays(
                    offsets, pa.array(values, mask=is_null)
                )
                yield pa.record_batch(
                    [chunk["user_id"], pc.list_value_length(chunk["cells"]), ratings],
                    ["user_id", "n_items", "ratings"],
                )

        total = expr("double(sum(rating)) AS total")
        return (
            self.items.with_positions(
                self._ratings.groupBy("user_id", "item_id").agg(total)
            )
            .groupBy("user_id")
            .agg(expr("collect_list(struct(position, total)) AS cells"))
            .mapInArrow(densify, "user_id bigint, n_items int, ratings array<double>")
        )

    def as_columns(self) -> DataFrame:
        """Return the matrix in wide format: ``user_id`` and one column per item, named by id."""
        item_positions = self.items.table.orderBy("position").collect()
        columns = [
            f"ratings[{position}] AS `{item_id}`"
            for item_id, position in item_positions
        ]
        return self.as_arrays().selectExpr("user_id", *columns)


def item_correlations(
    entries: DataFrame, item_index: ItemIndex, min_users: int = 2
) -> DataFrame:
    """Compute the Pearson correlation of each item pair over users who have a value for both.

    ``entries`` has one ``value`` per ``user_id`` and ``item_id``. The result has
    ``item_a < item_b``, ``n_users`` and ``correlation``, which is null if either item has zero
    variance among those users.

    The sums are entries of the sparse input's Gram matrix, which is split into tiles. Each task
    accumulates its users' products for one tile pair at a time, to avoid materialising a row per
    user and item pair.
    """
    tile_pairs = build_tile_pairs(entries, item_index)
    schema = "item_a bigint, item_b bigint, " + ", ".join(
        f"{name} double" for name in _MERGE_AGGREGATES
    )
    agg_exprs = [
        expr(f"{agg}({name}) AS {name}") for name, agg in _MERGE_AGGREGATES.items()
    ]
    stats = (
        tile_pairs.mapInArrow(_gram_products, schema)
        .groupBy(_PAIR_COLUMNS)
        .agg(*agg_exprs)
    )
    denominator = "sqrt(greatest(n * aa - a * a, 0) * greatest(n * bb - b * b, 0))"
    correlation = clamp_correlation_sql(f"try_divide(n * ab - a * b, {denominator})")
    return stats.filter(f"n >= {min_users}").selectExpr(
        *_PAIR_COLUMNS,
        "bigint(n) AS n_users",
        f"if(low_a < high_a AND low_b < high_b, {correlation}, NULL) AS correlation",
    )


def build_tile_pairs(entries: DataFrame, item_index: ItemIndex) -> DataFrame:
    """Return each user's ``left`` and ``right`` entries for every tile pair they have entries in.

    Tiles are paired by index and the entries are joined by user and tile, so no single task has to
    copy or multiply all the entries of a very active user.
    """
    entry_sql = (
        f"struct(position % {ITEMS_PER_TILE} AS slot, item_id, double(value) AS value)"
    )
    user_tiles = (
        item_index.with_positions(entries)
        .groupBy("user_id", expr(f"position DIV {ITEMS_PER_TILE} AS tile"))
        .agg(expr(f"sort_array(collect_list({entry_sql})) AS strip"))
    )
    n_tiles = math.ceil(item_index.size / ITEMS_PER_TILE)
    if n_tiles <= 1:
        return user_tiles.selectExpr(
            "tile left_tile", "tile right_tile", "strip left", "strip right"
        )
    user_tiles = stored(user_tiles, "strips")
    tile_cols = ["left_tile", "right_tile"]
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(MIN_USER_SHARDS, 8 * n_partitions // n_tiles**2)
    return (
        user_tiles.groupBy("user_id")
        .agg(collect_list("tile").alias("tiles"))
        .selectExpr("*", "explode(tiles) AS left_tile")
        .join(
            user_tiles.toDF("user_id", "left_tile", "left").hint("merge"),
            ["user_id", "left_tile"],
        )
        .selectExpr(
            "*", "explode(filter(tiles, tile -> tile >= left_tile)) AS right_tile"
        )
        .join(
            user_tiles.toDF("user_id", "right_tile", "right").hint("merge"),
            ["user_id", "right_tile"],
        )
        .repartition(*tile_cols, pmod(F.hash("user_id"), lit(n_shards)))
        .select(*tile_cols, "left", "right")
        .sortWithinPartitions(*tile_cols)
    )


class _TileSums:
    """Accumulates ``_MERGE_AGGREGATES`` for one tile pair. ``drain`` returns and resets them."""

    START = np.array(
        [
            [{"sum": 0, "min": np.inf, "max": -np.inf}[m]]
            for m in _MERGE_AGGREGATES.values()
        ]
    )

    def __init__(self) -> None:
        self._sums = np.repeat(self.START, ITEMS_PER_TILE**2, axis=1)
        self._items = np.zeros((2, ITEMS_PER_TILE), np.int64)

    def add(self, left: pa.ListArray, right: pa.ListArray, is_diagonal: bool) -> None:
        left_slots, left_items, left_values = flatten_struct_lists(left)
        right_slots, right_items, right_values = flatten_struct_lists(right)
        self._items[0, left_slots], self._items[1, right_slots] = (
            left_items,
            right_items,
        )
        row_ids = pc.list_parent_indices(left).to_numpy()
        lengths = right.value_lengths().to_numpy()
        ends = np.cumsum(lengths)[row_ids]
        # On a diagonal tile, pair each entry only with the same user's later entries.
        n_pairs = (
            ends - np.arange(len(row_ids)) - 1 if is_diagonal else lengths[row_ids]
        )
        i = np.repeat(np.arange(len(row_ids)), n_pairs)
        j = np.arange(len(i)) + (ends - np.cumsum(n_pairs))[i]
        indices = left_slots[i] * ITEMS_PER_TILE + right_slots[j]
        a, b = left_values[i], right_values[j]
        terms = [1.0, a, b, a * a, b * b, a * b, a, b, a, b]
        for acc, agg, term in zip(self._sums, _MERGE_AGGREGATES.values(), terms):
            {"sum": np.add, "min": np.minimum, "max": np.maximum}[agg].at(
                acc, indices, term
            )

    def drain(self) -> pa.RecordBatch:
        indices = np.flatnonzero(self._sums[0])
        items = [
            ids[slots]
            for ids, slots in zip(self._items, np.divmod(indices, ITEMS_PER_TILE))
        ]
        batch = pa.record_batch(
            [*items, *self._sums[:, indices]], [*_PAIR_COLUMNS, *_MERGE_AGGREGATES]
        )
        self._sums[:, indices] = self.START
        return batch


def _gram_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate item-pair statistics in bounded chunks. The input must be sorted by tile pair."""
    acc, current_tiles = _TileSums(), None
    for batch in batches:
        n_left, n_right = (
            batch[side].value_lengths().to_numpy() for side in ("left", "right")
        )
        chunk_ids = np.cumsum(n_left.astype(np.int64) * n_right) // MAX_CELLS
        keys = np.array(
            [batch["left_tile"].to_numpy(), batch["right_tile"].to_numpy(), chunk_ids]
        )
        starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            if (tiles := tuple(keys[:2, start])) != current_tiles:
                yield acc.drain()
            current_tiles = tiles
            acc.add(
                batch["left"][start:end],
                batch["right"][start:end],
                tiles[0] == tiles[1],
            )
    yield acc.drain()
