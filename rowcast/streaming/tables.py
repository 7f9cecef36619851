"""Parquet tables with idempotent micro-batch commits.

Each batch is written to a hidden staging directory and renamed into place, so readers never see a
partial batch. Like Spark's streaming checkpoints, this requires a file system with atomic renames.
Data is never overwritten or deleted.
"""

import uuid
from collections.abc import Callable, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowcast.frames import create_local_dataframe

BATCH_PREFIX = "batch="


class BatchTable:
    """A Parquet table with one ``batch=<id>`` partition per committed batch.

    Use ``read`` to treat it as an append-only table, or ``latest`` and ``previous`` to treat it as
    a series of snapshots. Setting ``partition_by`` enables partition pruning on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self._partition_by = partition_by
        self._spark = spark
        self._path = path
        self._schema = schema
        # PySpark has no public API to list or rename files on the cluster's file systems.
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Commit a batch, unless an earlier attempt already committed it.

        ``df`` is always evaluated, because a stateful query saves its state only on evaluation.
        """
        staging_path = f"{self._path}/_attempts/{uuid.uuid4().hex}"
        if self._partition_by:
            df = df.hint("rebalance", self._partition_by)
        df.write.parquet(staging_path, partitionBy=self._partition_by)
        target_path = self._as_path(self._folder(batch_id))
        if not (
            self.has(batch_id)
            or self._files.rename(self._as_path(staging_path), target_path)
        ):
            raise OSError(f"could not commit batch {batch_id} to {self._path}")

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        entries = self._files.globStatus(self._as_path(self._folder("*"))) or []
        return sorted(
            int(entry.getPath().getName().removeprefix(BATCH_PREFIX))
            for entry in entries
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = list(
            map(self._folder, self.batch_ids() if batch_ids is None else batch_ids)
        )
        if not paths:
            return create_local_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).select(StructType.fromDDL(self._schema).names)

    def latest(self) -> DataFrame:
        """Read the latest committed batch."""
        return self.read(self.batch_ids()[-1:])

    def previous(self, batch_id: int) -> DataFrame:
        """Read the last committed batch before ``batch_id``, without listing older batches."""
        earlier_ids = filter(self.has, reversed(range(batch_id)))
        return self.read(list(islice(earlier_ids, 1)))

    def has(self, batch_id: int) -> bool:
        return self._files.exists(self._as_path(self._folder(batch_id)))

    def _folder(self, batch_id: int | str) -> str:
        return f"{self._path}/{BATCH_PREFIX}{batch_id}"


class UpsertTable:
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    ``merge`` reduces its input to one row per key. Batches are stored as deltas and merged on read.
    Every ``compact_every`` batches they are compacted into a snapshot, which limits the number of
    deltas a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
        partition_by: str | None = None,
    ):
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema, partition_by)
        self._changes = BatchTable(spark, f"{path}/changes", schema, partition_by)
        self._merge = merge
        self._compact_every = compact_every

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        if batch_id % self._compact_every:
            self._changes.commit(batch_id, self._merge(df))
        else:
            self._snapshots.commit(
                batch_id, self._merge(self.read(batch_id - 1).unionByName(df))
            )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest state, or the state at batch ``as_of`` without listing older batches."""
        if as_of is None:
            as_of = max([-1, *self._snapshots.batch_ids(), *self._changes.batch_ids()])
        base_ids = list(islice(filter(self._snapshots.has, range(as_of, -1, -1)), 1))
        delta_ids = list(
            filter(self._changes.has, range(max(base_ids, default=-1) + 1, as_of + 1))
        )
        base_df = self._snapshots.read(base_ids)
        return (
            self._merge(base_df.unionByName(self._changes.read(delta_ids)))
            if delta_ids
            else base_df
        )
