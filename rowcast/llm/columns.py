"""Column expressions shared by multiple operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from rowcast.llm.kernels.words import CHUNK_BYTES, Words, with_chunking

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3 * 2**20
PACKED_WORD_BYTES = 4


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default suits narrow rows. With text columns, each task fills off-heap buffers many
    times that size, and executors do not release the memory.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def text_udf(
    function: Callable[..., pa.Array], result_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that processes about ``chunk_bytes`` of its first column at a time."""
    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(with_chunking(function, chunk_bytes), result_type)


def pack_word_hashes(text: Column | str) -> Column:
    """Pack a text's word hashes into one binary value that can be shuffled for alignment."""

    def pack(texts: pa.Array) -> pa.Array:
        return Words.of(texts).hashed().packed()

    return text_udf(pack, "binary")(text)


def slice_packed_words(packed: str, start: Column, end: Column) -> Column:
    """Return the packed word hashes in ``[start, end)``; empty if ``end <= start``."""
    return col(packed).substr(
        PACKED_WORD_BYTES * start + 1, PACKED_WORD_BYTES * (end - start)
    )
