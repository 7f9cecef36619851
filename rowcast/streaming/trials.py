"""Score free trials as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from rowcast.operators.trees import TreeEnsemble
from rowcast.plans.trials.conversion import fit_tree
from rowcast.plans.trials.examples import GROUP, has_usage_features, with_country_group
from rowcast.sources.tables import FREE_TRIALS
from rowcast.storage import make_run_path
from rowcast.streaming.job import StreamingJob
from rowcast.streaming.tables import BatchTable

SCHEMA = f"trial_id bigint, {GROUP} string, tree_leaf int, probability double, prediction int"


class TrialScoring(StreamingJob):
    """Append a conversion score for each incoming trial, using the job's saved decision tree.

    Trials with a missing usage feature are kept with null scores.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._model_path = f"{folder}/model"
        self.scores = BatchTable(spark, f"{folder}/scores", SCHEMA)

    def train(self, trials_df: DataFrame) -> None:
        """Fit and save the decision tree. Call this once, before the job's first run."""
        fit_tree(trials_df).save(self.spark, self._model_path)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        tree = TreeEnsemble.load(self.spark, self._model_path)
        is_scorable = has_usage_features()
        return with_country_group(stream_df).select(
            "trial_id",
            GROUP,
            when(is_scorable, tree.leaf()).alias("tree_leaf"),
            when(is_scorable, tree.mean_label()).alias("probability"),
            when(is_scorable, tree.predicted_class()).alias("prediction"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.scores.commit(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.scores.read()


def stream_trial_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the conversion model, then load it to score all trials as a stream."""
    job = TrialScoring(spark, make_run_path(spark, "scoring"))
    job.train(FREE_TRIALS.read(spark, data_dir))
    return job.catch_up(FREE_TRIALS.read_stream(spark, data_dir))
