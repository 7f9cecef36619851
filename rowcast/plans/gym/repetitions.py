"""Linear regression for predicting a competitor's repetition count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowcast.operators.metrics import regression_metrics
from rowcast.operators.regression.linear import build_linear_problem
from rowcast.operators.statistics.profiling import count_valid_rows
from rowcast.plans.gym.examples import LABEL, REPETITION_FEATURES, has_required_fields
from rowcast.sources.tables import GYM_COMPETITORS


class RepetitionModel:
    """Regress repetitions on age, height, weight and gender, using OLS on all valid rows."""

    def __init__(self, competitors: DataFrame):
        self._all = competitors
        self._complete = competitors.filter(has_required_fields())
        problem = build_linear_problem(self._complete, REPETITION_FEATURES, LABEL)
        self.model = problem.fit()
        self.scores = problem.evaluate(self.model)

    def predictions(self) -> DataFrame:
        """Return actual and predicted repetitions for competitors with all required fields."""
        predictions = self.model.transform(self._complete)
        return predictions.selectExpr(
            "competitor_id", f"{LABEL} AS label", "prediction"
        )

    def coefficients(self) -> DataFrame:
        """Return the intercept and named coefficients, with training metrics on each row."""
        return self.model.coefficient_table().withColumns(
            {
                "n_rows": lit(self.scores.n_rows).cast("bigint"),
                "r2": lit(self.scores.r2).cast("double"),
                "rmse": lit(self.scores.rmse).cast("double"),
            }
        )

    def reports(self) -> dict[str, DataFrame]:
        return {
            "row_counts": count_valid_rows(self._all, has_required_fields()),
            "coefficients": self.coefficients(),
            "predictions": self.predictions(),
        }


def gym_reps_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the repetition model and return actual and predicted repetitions per competitor."""
    return RepetitionModel(GYM_COMPETITORS.read(spark, data_dir)).predictions()


def gym_reps_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression coefficients for age (years), height (cm), weight (kg) and gender."""
    return RepetitionModel(GYM_COMPETITORS.read(spark, data_dir)).coefficients()


def repetition_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the repetition model on its training data."""
    return regression_metrics(gym_reps_regression(spark, data_dir))
