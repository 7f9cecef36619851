"""Per-column counts of the invalid values that exclude input rows from the models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowcast.frames import union_all
from rowcast.functions.values import all_finite, all_present
from rowcast.operators.statistics.profiling import count_invalid_values
from rowcast.sources import tables
from rowcast.sources.tables import Table

REQUIRED_COLUMNS = (
    (tables.GYM_COMPETITORS, ("gender", "age", "height", "weight", "no_of_reps")),
    (tables.FREE_TRIALS, ("rebill_period", "chapter_access_count", "seconds_watched")),
    (
        tables.HOUSES,
        ("price", "bedrooms", "bathrooms", "sqft_living", "sqft_above", "floors"),
    ),
    (
        tables.CHAPTER_VIEWS,
        ("age", "payment_method_type", "country", "rebill_period_in_months"),
    ),
    (tables.COURSE_VIEWS, ("user_id", "course_id", "proportion_watched")),
)
NONZERO_COLUMNS = ("sqft_living",)


def model_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid values in each required column, with one scan per table."""
    return union_all(
        count_invalid_values(
            table.read(spark, data_dir),
            {name: _is_valid_value(table, name) for name in columns},
        ).select(lit(table.name).alias("table_name"), "*")
        for table, columns in REQUIRED_COLUMNS
    )


def _is_valid_value(table: Table, name: str) -> Column:
    if table.columns[name] == "string":
        return all_present(name)
    return (
        all_finite(name) & (col(name) != 0)
        if name in NONZERO_COLUMNS
        else all_finite(name)
    )
