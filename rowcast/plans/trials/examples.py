"""Training data for the trial conversion models: country groups, labels and the holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rowcast.functions.values import all_finite, flag, group_categories
from rowcast.functions.vectors import assemble_vector
from rowcast.operators.features.dictionaries import fit_dictionary
from rowcast.operators.features.encoding import Features
from rowcast.operators.splits import Split
from rowcast.sources.tables import FREE_TRIALS

# Country values that each form their own group.
UNGROUPED_COUNTRIES = ("GB", "US", "IN", "UNKNOWN")
# Country codes in the EUROPE group. Greece uses its European Union code EL rather than GR.
EUROPE = tuple(
    "AT BE BG CH CY CZ DE DK EE EL ES EU FI FR HR HU "
    "IE IS IT LI LT LU LV MT NL NO PL PT RO SE SI SK".split()
)

GROUP = "country_group"
USAGE_FEATURES = ("rebill_period", "chapter_access_count", "seconds_watched")
FEATURES = Features(numeric=USAGE_FEATURES, categorical=(GROUP,))
SPLIT = Split(("trial_id",), train_share=0.8)


def with_country_group(trials: DataFrame) -> DataFrame:
    """Add ``country_group``. Countries are matched exactly, so 'gb' and ' US' map to OTHER."""
    group = group_categories(
        "country", UNGROUPED_COUNTRIES, {"EUROPE": EUROPE}, other="OTHER"
    )
    return trials.withColumn(GROUP, group)


def label_trials(trials: DataFrame) -> DataFrame:
    """Add ``country_group`` and a ``label`` that is 1 if the trial led to a payment."""
    return with_country_group(trials).withColumn(
        "label", flag(col("payments_made") >= 1)
    )


def has_usage_features() -> Column:
    """Return a predicate that checks all usage features are finite, as the tree models require."""
    return all_finite(*USAGE_FEATURES)


def index_country_groups(trials: DataFrame) -> DataFrame:
    """Index the observed country groups by descending frequency."""
    dictionary = fit_dictionary(label_trials(trials), [GROUP])
    return dictionary.table.selectExpr(
        "category_code AS group_code", f"category AS {GROUP}", "n_rows AS n_trials"
    )


def country_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each trial's country to one of six groups to reduce cardinality for tree splits."""
    return label_trials(FREE_TRIALS.read(spark, data_dir)).select(
        "trial_id", "country", GROUP
    )


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct country values with their groups to check which map to OTHER."""
    return country_groups(spark, data_dir).select("country", GROUP).distinct()


def conversion_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trial 1 if it led to a payment; refunds and unknown outcomes count as 0."""
    return label_trials(FREE_TRIALS.read(spark, data_dir)).select(
        "trial_id", "payments_made", "label"
    )


def trial_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``is_holdout`` flag marking the 20% of trials held out from training."""
    return FREE_TRIALS.read(spark, data_dir).withColumn(
        "is_holdout", SPLIT.is_holdout()
    )


def trial_country_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country group with its trial count and the code used in feature vectors."""
    return index_country_groups(FREE_TRIALS.read(spark, data_dir))


def decoded_country_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each trial's country group, then decode the distinct codes back to names."""
    trials = label_trials(FREE_TRIALS.read(spark, data_dir))
    dictionary = fit_dictionary(trials, [GROUP])
    distinct_codes_df = (
        dictionary.encode(trials, {GROUP: "group_code"}).select("group_code").distinct()
    )
    return dictionary.decode(distinct_codes_df, "group_code", GROUP)


def trial_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's label and feature vector (group code and usage) for tree-based models."""
    trials = label_trials(FREE_TRIALS.read(spark, data_dir))
    encoded_df = fit_dictionary(trials, [GROUP]).encode(trials, {GROUP: "group_code"})
    features = when(
        has_usage_features(), assemble_vector(["group_code", *USAGE_FEATURES])
    )
    return encoded_df.select("trial_id", GROUP, "label", features.alias("features"))
