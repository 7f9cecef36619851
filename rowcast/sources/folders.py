"""Read landing directories into the files and records DataFrames of ``rowcast.sources.landing``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowcast.frames import create_local_dataframe
from rowcast.sources.csv_files import CSV_PATTERN
from rowcast.sources.tables import BATCH_BYTES, build_stream_reader


def read_records(
    spark: SparkSession, path: str, pattern: str = CSV_PATTERN
) -> DataFrame:
    """Read records from the files whose names match ``pattern``.

    Large files are split across tasks. ``record_no`` is null after a file's first split, because a
    task that starts mid-file does not know how many lines precede it.
    """
    return _lines_to_records(
        spark.read.text(path, lineSep="\n", pathGlobFilter=pattern)
    )


def read_records_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream records from CSV files as they arrive, with the same schema as ``read_records``."""
    reader = build_stream_reader(spark, files_per_batch, batch_bytes)
    return _lines_to_records(
        reader.text(path, lineSep="\n", pathGlobFilter=CSV_PATTERN)
    )


def read_files(spark: SparkSession, path: str, pattern: str = CSV_PATTERN) -> DataFrame:
    """Read the full text of each file whose name matches ``pattern`` (up to 2 GB per file)."""
    text_df = spark.read.text(path, wholetext=True, pathGlobFilter=pattern)
    # Spark lists zero-byte files but returns no rows for them.
    paths_df = create_local_dataframe(
        spark, [(name,) for name in text_df.inputFiles()], "path string"
    )
    non_empty_df = spark.read.load(path, "binaryFile", pathGlobFilter=pattern)
    empty_df = paths_df.selectExpr(*_names("path")).subtract(
        non_empty_df.selectExpr(*_names())
    )
    return text_df.selectExpr(*_names(), "value AS file_text").unionByName(
        empty_df.selectExpr("*", "'' AS file_text")
    )


def _lines_to_records(lines_df: DataFrame) -> DataFrame:
    non_empty_df = lines_df.selectExpr(
        *_names(),
        "left(value, length(value) - int(endswith(value, char(13)))) AS raw_line",
        "_metadata.file_block_start = 0 AS opens_file",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
    ).filter("raw_line != ''")
    return (
        non_empty_df.mapInArrow(
            _add_line_numbers, f"{non_empty_df.schema.toDDL()}, line_no int"
        )
        .filter("line_no > 0 OR NOT opens_file")
        .selectExpr(
            "file_name",
            "folder",
            "if(opens_file, line_no, NULL) AS record_no",
            "raw_line",
        )
    )


def _add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each split's lines from 0. The scan preserves line order, so no shuffle is needed."""
    last_split, line_offset = 0, 0
    for batch in batches:
        splits = batch["split"].to_numpy()
        index = np.arange(batch.num_rows)
        is_split_start = splits != np.append(last_split, splits[:-1])
        line_no = index - np.maximum.accumulate(
            np.where(is_split_start, index, -line_offset)
        )
        last_split = splits[-1]
        line_offset = line_no[-1] + 1
        yield batch.append_column("line_no", pa.array(line_no, pa.int32()))


def _names(path_col: str = "_metadata.file_path") -> list[str]:
    # Paths are percent-encoded, but "+" is literal and must not be decoded as a space.
    decoded_path = f"url_decode(replace({path_col}, '+', '%2B'))"
    return [
        f"split_part({decoded_path}, '/', -1) AS file_name",
        f"split_part({decoded_path}, '/', -2) AS folder",
    ]
