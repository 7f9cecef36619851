"""Source table definitions and their Parquet readers."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Micro-batch boundaries affect streaming model training, so they must not depend on the cluster.
BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class Table:
    """A table's name and ordered column types.

    ``aliases`` maps alternative column names in exports to canonical names. ``generated_key`` is
    the surrogate key column generated on load if an export does not include it.
    """

    name: str
    columns: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=dict)
    generated_key: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {type_name}" for name, type_name in self.columns.items()
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def read_stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``<data_dir>/<name>.parquet`` as a stream."""
        # The file source treats a plain path as a directory; a glob can also match a single file.
        return self.watch(spark, f"{data_dir}/{{{self.name}.parquet}}")

    def watch(
        self,
        spark: SparkSession,
        path: str,
        files_per_batch: int | None = None,
        batch_bytes: int = BATCH_BYTES,
    ) -> DataFrame:
        """Stream the Parquet files that arrive in a directory or match a glob pattern."""
        return (
            build_stream_reader(spark, files_per_batch, batch_bytes)
            .schema(self.schema)
            .parquet(path)
        )


def build_stream_reader(
    spark: SparkSession,
    files_per_batch: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataStreamReader:
    """Build a reader that limits each micro-batch by file count if given, otherwise by bytes."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


GYM_COMPETITORS = Table(
    "gym_competitors",
    {
        "competitor_id": "bigint",
        "gender": "string",
        "age": "int",
        "height": "int",
        "weight": "int",
        "no_of_reps": "int",
    },
    generated_key="competitor_id",
)

FREE_TRIALS = Table(
    "free_trials",
    {
        "trial_id": "bigint",
        "country": "string",
        "rebill_period": "int",
        "payments_made": "int",
        "chapter_access_count": "int",
        "seconds_watched": "int",
    },
    generated_key="trial_id",
)

HOUSES = Table(
    "houses",
    {
        "house_id": "bigint",
        "sale_date": "date",
        "price": "double",
        "bedrooms": "int",
        "bathrooms": "double",
        "sqft_living": "int",
        "sqft_lot": "int",
        "floors": "double",
        "waterfront": "int",
        "view_rating": "int",
        "house_condition": "int",
        "grade": "int",
        "sqft_above": "int",
        "yr_built": "int",
        "yr_renovated": "int",
        "zipcode": "int",
        "latitude": "double",
        "longitude": "double",
        "sqft_living15": "int",
        "sqft_lot15": "int",
    },
    aliases={
        "id": "house_id",
        "date": "sale_date",
        "view": "view_rating",
        "condition": "house_condition",
        "lat": "latitude",
        "long": "longitude",
    },
    generated_key="house_id",
)

CHAPTER_VIEWS = Table(
    "chapter_views",
    {
        "obs_id": "bigint",
        "observation_date": "date",
        "is_cancelled": "boolean",
        "payment_method_type": "string",
        "country": "string",
        "rebill_period_in_months": "int",
        "first_sub": "int",
        "age": "int",
        "all_time_views": "int",
        "last_month_views": "int",
        "next_month_views": "int",
    },
    generated_key="obs_id",
)

COURSE_VIEWS = Table(
    "course_views",
    {
        "user_id": "bigint",
        "course_id": "bigint",
        "proportion_watched": "double",
        "reported_at": "timestamp_ntz",
    },
)

EXPORT_FILES = Table(
    "export_files",
    {
        "file_name": "string",
        "folder": "string",
        "arrived_at": "timestamp_ntz",
        "file_text": "string",
    },
)

ALL_TABLES = (
    GYM_COMPETITORS,
    FREE_TRIALS,
    HOUSES,
    CHAPTER_VIEWS,
    COURSE_VIEWS,
    EXPORT_FILES,
)
