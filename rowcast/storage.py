"""Shared storage for intermediate results, so that jobs can recover from executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder. A cluster must name one,
    because other machines could not read a local folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="rowcast-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def make_run_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared storage for one run's files."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new ``path`` and read the result back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table in shared storage and return it."""
    return materialize_to_parquet(rows, make_run_path(rows.sparkSession, purpose))


def materialize_with_shuffle_cleanup(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` like ``stored``, removing shuffle files as soon as the write finishes.

    Shuffle files otherwise accumulate until garbage collection. An explicit session setting for
    shuffle cleanup takes precedence.
    """
    conf = rows.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        return stored(rows, purpose)
    conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        return stored(rows, purpose)
    finally:
        conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialize_bucketed(
    rows: DataFrame, purpose: str, key: str, n_buckets: int
) -> DataFrame:
    """Materialize a large DataFrame bucketed by ``key``, so grouping by it needs no shuffle.

    Spark keeps bucketing metadata in the catalog, so the table is registered until it is loaded.
    """
    spark = rows.sparkSession
    table_name = f"rowcast_{purpose}_{uuid.uuid4().hex}"
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    rows.write.bucketBy(n_buckets, key).saveAsTable(
        table_name,
        format="parquet",
        path=make_run_path(spark, purpose),
        compression="zstd",
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
