"""Feature and label preparation for the gym models."""

from pyspark.sql import Column, DataFrame, SparkSession

from rowcast.functions.values import all_finite, all_present
from rowcast.operators.features.encoding import Encoding, Features
from rowcast.operators.statistics.profiling import describe_columns
from rowcast.sources.tables import GYM_COMPETITORS

LABEL = "no_of_reps"
BODY = ("age", "height", "weight")
MEASURES = (*BODY, LABEL)
REPETITION_FEATURES = Features(BODY, ("gender",))


def has_required_fields() -> Column:
    """Check that gender is present and all measurements are finite, without validating ranges."""
    return all_present("gender") & all_finite(*MEASURES)


def competitor_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each competitor's ID and numeric measurements."""
    return GYM_COMPETITORS.read(spark, data_dir).select("competitor_id", *MEASURES)


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics; the ranges reveal heights in inches and weights in pounds."""
    return describe_columns(GYM_COMPETITORS.read(spark, data_dir), MEASURES)


def labelled_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the repetition count column to ``label``, as MLlib estimators expect."""
    return GYM_COMPETITORS.read(spark, data_dir).withColumnRenamed(LABEL, "label")


def gender_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode non-null genders, with the least frequent category encoded as all zeros."""
    competitors = (
        GYM_COMPETITORS.read(spark, data_dir).select("competitor_id", "gender").dropna()
    )
    encoding = Encoding.learn(competitors, Features((), ("gender",)))
    return encoding.with_dense_vector(competitors, "indicators")


def repetition_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble labelled feature vectors (age, height, weight, gender) for the repetition model."""
    competitors = GYM_COMPETITORS.read(spark, data_dir).filter(has_required_fields())
    vectors = Encoding.learn(competitors, REPETITION_FEATURES).with_dense_vector(
        competitors
    )
    return vectors.selectExpr("competitor_id", f"{LABEL} AS label", "features")
