"""Running totals over a sort order, without shuffling a whole group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, zeroifnull

from rowcast.storage import checkpoint_dataframe


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's running sum as ``<name>`` and its group total as ``<name>_total``.

    ``order_by`` must have no ties within a group, and group keys must not be null. The rows are
    range-partitioned. Each partition computes a local running sum and adds the totals of the
    preceding partitions, so the only window over a whole group processes one row per partition.
    """
    # Range boundaries are resampled on every evaluation; checkpoint to keep them stable.
    partitioned_df = checkpoint_dataframe(
        df.withColumns(dict(amounts))
        .repartitionByRange(*group_by, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*group_by, "_range")
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            *group_by,
            "_range",
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in amounts
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ],
        )
    )
    running_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.sum(name).over(running_window) + zeroifnull(f"_before_{name}")
        for name in amounts
    }
    return (
        partitioned_df.join(offsets_df, [*group_by, "_range"])
        .withColumns(totals)
        .drop("_range", *[f"_before_{name}" for name in amounts])
    )
