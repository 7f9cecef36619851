"""Training, hyperparameter tuning and batch scoring for the house price model."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rowcast.frames import create_local_dataframe
from rowcast.functions.aggregates import r_squared, rmse
from rowcast.operators.features.stages import (
    DerivedColumnTransformer,
    FeatureEncoder,
    to_indexed_features,
)
from rowcast.operators.regression.linear import LinearProblem, build_linear_problem
from rowcast.operators.regression.model import LinearModel
from rowcast.operators.regression.penalties import Penalty, penalty_grid
from rowcast.operators.regression.tuning import PenaltySearch, search_grid, tune
from rowcast.plans.houses import examples
from rowcast.plans.houses.examples import FEATURES, LABEL, SPLIT, filter_valid_sales
from rowcast.sources.tables import HOUSES
from rowcast.storage import make_run_path, materialize_to_parquet

PARAM_GRID = penalty_grid(reg_params=(0.01, 0.1, 0.5), elastic_nets=(0, 0.5, 1))
# Default regularisation for analyses that skip tuning. It guarantees a unique solution.
RIDGE = Penalty(reg_param=0.1)
PREDICTION_COLUMNS = ("house_id", "sale_date", "price", "prediction")


def build_price_problem(sales: DataFrame) -> LinearProblem:
    """Build the price regression from valid sales, split into fit, validation and holdout sets."""
    return build_linear_problem(sales, FEATURES, LABEL, SPLIT.part())


class PriceModel:
    """Tune a regularised house price regression and evaluate it on the holdout set.

    Category dictionaries are fitted on the training set only.
    """

    def __init__(self, houses: DataFrame, param_grid: Sequence[Penalty] = PARAM_GRID):
        self._all = houses
        self._sales = filter_valid_sales(houses)
        self.tuned = tune(build_price_problem(self._sales), param_grid)

    def summary(self) -> DataFrame:
        """Return one row with the best penalty, refitted parameters and train/holdout metrics."""
        model = self.tuned.model
        train = self.tuned.train
        holdout = self.tuned.holdout
        metrics = (
            train.n_rows,
            holdout.n_rows,
            train.r2,
            train.rmse,
            holdout.r2,
            holdout.rmse,
        )
        return create_local_dataframe(
            self._all.sparkSession,
            [(*model.parameters, *metrics)],
            f"{model.PARAMETERS_SCHEMA}, train_rows bigint, holdout_rows bigint, "
            "train_r2 double, train_rmse double, holdout_r2 double, holdout_rmse double",
        )

    def holdout_predictions(self) -> DataFrame:
        """Return the holdout sales with a ``prediction`` column added."""
        return self.tuned.model.transform(self._sales.filter(SPLIT.is_holdout()))

    def reports(self) -> dict[str, DataFrame]:
        return {
            "row_counts": examples.row_counts(self._all),
            "summary": self.summary(),
            "tuning": self.tuned.search.report(
                self._all.sparkSession, validation_r2="r2"
            ),
            "coefficients": self.tuned.model.coefficient_table(),
            "holdout_predictions": self.holdout_predictions(),
        }


def fit_price_pipeline(train_df: DataFrame) -> PipelineModel:
    """Fit a pipeline on raw sales that derives features, encodes them and tunes the penalty."""
    stages = [
        DerivedColumnTransformer(examples.with_above_share),
        FeatureEncoder(FEATURES),
        PenaltySearch(to_indexed_features(FEATURES), LABEL, PARAM_GRID, SPLIT),
    ]
    return Pipeline(stages=stages).fit(train_df)


class PricePipeline:
    """Fit and evaluate a reusable pipeline that combines feature encoding and penalty tuning.

    ``model`` is the MLlib pipeline, fitted on the training set; ``encoder`` and ``tuner`` are
    its fitted stages.
    """

    def __init__(self, houses: DataFrame):
        self._all = houses
        sales = filter_valid_sales(houses).select(*houses.columns)
        self._holdout = sales.filter(SPLIT.is_holdout())
        self.model = fit_price_pipeline(sales.filter(~SPLIT.is_holdout()))
        _, self.encoder, self.tuner = self.model.stages

    def holdout_predictions(self) -> DataFrame:
        """Return holdout predictions, or an empty DataFrame if the training set was empty."""
        predictions = self.model.transform(self._holdout).select(*PREDICTION_COLUMNS)
        return predictions.filter(lit(self.tuner.winner.n_rows > 0))

    def summary(self) -> DataFrame:
        """Return one row with the best model's penalty, intercept and train/holdout metrics."""
        best_model = self.tuner.winner
        train = self.tuner.train
        metric_exprs = (
            count("*"),
            r_squared(LABEL, "prediction"),
            rmse(LABEL, "prediction"),
        )
        holdout = self.holdout_predictions().agg(*metric_exprs).first()
        penalty = best_model.penalty.reg_param, best_model.penalty.elastic_net
        return create_local_dataframe(
            self._all.sparkSession,
            [
                (
                    *penalty,
                    best_model.intercept,
                    train.n_rows,
                    train.r2,
                    train.rmse,
                    *holdout,
                )
            ],
            "reg_param double, elastic_net double, intercept double, "
            "train_rows bigint, train_r2 double, train_rmse double, "
            "holdout_rows bigint, holdout_r2 double, holdout_rmse double",
        )

    def reports(self) -> dict[str, DataFrame]:
        return {
            "row_counts": examples.row_counts(self._all),
            "summary": self.summary(),
            "tuning": self.tuner.search.report(
                self._all.sparkSession, validation_r2="r2"
            ),
            "dictionaries": self.encoder.encoding.dictionary.table,
            "coefficients": self.encoder.decode_terms(
                self.tuner.winner.coefficient_table()
            ),
            "holdout_predictions": self.holdout_predictions(),
        }


def train_and_save(houses: DataFrame, model_path: str) -> None:
    """Fit the ridge price model on all valid sales and save it with its category dictionaries."""
    build_linear_problem(filter_valid_sales(houses), FEATURES, LABEL).fit(RIDGE).save(
        model_path
    )


def predict_prices(houses: DataFrame, model_path: str) -> DataFrame:
    """Load a saved model and add a ``prediction`` to every sale, including those with no price."""
    model = LinearModel.load(houses.sparkSession, model_path)
    return model.transform(examples.with_above_share(houses))


def house_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned price model's parameters with its training and holdout metrics."""
    return PriceModel(HOUSES.read(spark, data_dir)).summary()


def holdout_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual price and the tuned model's prediction for each holdout sale."""
    predictions = PriceModel(HOUSES.read(spark, data_dir)).holdout_predictions()
    return predictions.select(*PREDICTION_COLUMNS)


def house_price_tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the nine penalties on the validation set to assess sensitivity to regularisation."""
    problem = build_price_problem(filter_valid_sales(HOUSES.read(spark, data_dir)))
    return search_grid(problem, PARAM_GRID).report(spark, validation_r2="r2")


def house_price_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, reload it to score all sales, and write predictions to Parquet."""
    houses = HOUSES.read(spark, data_dir)
    run_path = make_run_path(spark, "valuation")
    train_and_save(houses, f"{run_path}/model")
    predictions = predict_prices(houses, f"{run_path}/model").select(
        *PREDICTION_COLUMNS
    )
    return materialize_to_parquet(predictions, f"{run_path}/values")


def staged_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the MLlib price pipeline on the training set and return its holdout predictions."""
    return PricePipeline(HOUSES.read(spark, data_dir)).holdout_predictions()


def house_price_tuned_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pipeline's holdout predictions with its feature vector size and best penalty."""
    pipeline = PricePipeline(HOUSES.read(spark, data_dir))
    penalty = pipeline.tuner.winner.penalty
    return pipeline.holdout_predictions().withColumns(
        {
            "vector_size": lit(pipeline.encoder.encoding.size),
            "reg_param": lit(float(penalty.reg_param)),
            "elastic_net": lit(float(penalty.elastic_net)),
        }
    )
