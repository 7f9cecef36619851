"""Cohesion and separation metrics for a given cluster assignment.

A point's silhouette is ``(b - a) / max(a, b)``, where ``a`` is its mean squared distance to the
other members of its cluster and ``b`` is the smallest such mean to another cluster. The score is 0
in a singleton cluster, or when both are 0. This matches MLlib's ``ClusteringEvaluator``.

Pairwise distances are not needed: the mean squared distance from a point to a cluster's members is
its squared distance to the centroid, plus the members' mean squared distance to that centroid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from rowcast.functions.aggregates import bounded_mean_sql, exact_variance_sql
from rowcast.functions.values import all_finite, all_present, quoted
from rowcast.operators.lookups import attach, fits_broadcast
from rowcast.operators.matching import top_matches
from rowcast.storage import checkpoint_dataframe


def cluster_cohesion(
    df: DataFrame, cluster_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows``, ``center``, ``sse`` and the mean ``silhouette`` for each cluster.

    Rows with a missing cluster or a non-finite feature are excluded. The silhouette is null if
    there is only one cluster.
    """
    xs = [f"x{index}" for index in range(len(feature_cols))]
    points = df.filter(all_present(cluster_col) & all_finite(*feature_cols)).selectExpr(
        f"{quoted(cluster_col)} AS cluster",
        *[f"double({quoted(name)}) AS {x}" for name, x in zip(feature_cols, xs)],
    )
    clusters = checkpoint_dataframe(
        points.groupBy("cluster")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"array({', '.join(map(bounded_mean_sql, xs))}) AS center"),
            F.expr(f"{' + '.join(map(exact_variance_sql, xs))} AS spread"),
        )
        .withColumn("item_id", monotonically_increasing_id())
    )
    n_clusters, row_bytes, *origin = clusters.selectExpr(
        "count(*)",
        f"nvl(max(octet_length(string(cluster))), 0) + {8 * (len(xs) + 4)}",
        *[f"nvl(percentile_approx(center[{i}], 0.5), 0D)" for i in range(len(xs))],
    ).first()

    def join_cluster_stats(
        table: DataFrame, join_key: str, stats_col: str
    ) -> DataFrame:
        lookup = clusters.selectExpr(
            join_key, f"(item_id, n_rows, center, spread) AS {stats_col}"
        )
        return attach(table, lookup, [join_key], n_keys=n_clusters, row_bytes=row_bytes)

    def mean_squared_distance_sql(stats_col: str) -> str:
        squared_distance = " + ".join(
            f"pow({x} - {stats_col}.center[{i}], 2)" for i, x in enumerate(xs)
        )
        return f"({squared_distance} + {stats_col}.spread)"

    distinct_points = points.groupBy("cluster", *xs).agg(F.expr("count(*) AS n_copies"))
    matched = _with_two_nearest_clusters(distinct_points, clusters, n_clusters, origin)
    if not fits_broadcast(n_clusters, row_bytes):
        # Checkpoint to avoid recomputation: both lookups count its join keys before joining.
        matched = checkpoint_dataframe(matched)
    with_own_stats = join_cluster_stats(matched, "cluster", "own")
    nearest_other_id = F.expr("get(array_remove(matches.item_id, own.item_id), 0)")
    scores = (
        join_cluster_stats(
            with_own_stats.withColumn("item_id", nearest_other_id), "item_id", "other"
        )
        .selectExpr(
            "cluster",
            "n_copies",
            f"{mean_squared_distance_sql('own')} * try_divide(own.n_rows, own.n_rows - 1) AS a",
            f"{mean_squared_distance_sql('other')} AS b",
        )
        .groupBy("cluster")
        .agg(
            F.expr("sum(n_copies * nvl(try_divide(b - a, greatest(a, b)), 0)) AS total")
        )
    )
    return clusters.join(scores, "cluster").selectExpr(
        f"cluster AS {quoted(cluster_col)}",
        "n_rows",
        "center",
        "n_rows * spread AS sse",
        f"if({n_clusters} > 1, total / n_rows, NULL) AS silhouette",
    )


def _with_two_nearest_clusters(
    points: DataFrame, clusters: DataFrame, n_clusters: int, origin: Sequence[float]
) -> DataFrame:
    """Add each point's two nearest clusters by mean squared distance; at least one is not its own.

    Minimising ``|x - c|^2 + spread`` is equivalent to maximising the dot product of ``(2x, -1)``
    and ``(c, |c|^2 + spread)``. Centring on an origin among the clusters limits precision loss.
    """
    point_exprs = [f"2 * (x{i} - {shift}D)" for i, shift in enumerate(origin)]
    center_exprs = [f"(center[{i}] - {shift}D)" for i, shift in enumerate(origin)]
    mean_squared_norm = " + ".join(
        [*[f"pow({expr}, 2)" for expr in center_exprs], "spread"]
    )
    return top_matches(
        points.selectExpr("*", f"array({', '.join(point_exprs)}, -1D) AS vector"),
        clusters.selectExpr(
            "item_id",
            f"array({', '.join(center_exprs)}, {mean_squared_norm}) AS vector",
        ),
        2,
        key=points.columns,
        n_items=n_clusters,
        width=len(origin) + 1,
    )
