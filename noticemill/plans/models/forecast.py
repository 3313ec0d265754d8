"""Forecast company scores as a recency-weighted mean plus a linear regression correction."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, log1p, sqrt

from noticemill.plans.models import hindsight
from noticemill.plans.scores.records import aggregate_daily_scores
from noticemill.sources.metrics import report_metrics
from noticemill.sources.scratch import materialize, stage
from noticemill.sources.tables import read_table
from noticemill.sources.warehouse import resolve_output_dir

_FEATURE_COLUMNS = ["last_score", "mean_score", "recent_score", "trend", "activity"]
_REGULARISATION = 0.001


def _mean_score() -> Column:
    return F.sum("score_sum") / F.sum("score_count")


def forecast_scores(
    daily_scores: DataFrame, landed: DataFrame, as_of: date
) -> DataFrame:
    """Return (qiye_id, last_score, predicted_score) from daily scores and events up to ``as_of``."""
    cutoffs = [as_of, *hindsight.get_training_cutoffs(daily_scores, as_of)]
    activity = (
        hindsight.get_recent_events(landed, cutoffs)
        .groupBy(hindsight.FEATURE_KEY)
        .agg(log1p(count("*")).alias("activity"))
    )
    outcomes = (
        hindsight.get_observed_outcomes(daily_scores, cutoffs)
        .groupBy(hindsight.FEATURE_KEY)
        .agg(_mean_score().alias("outcome"))
    )
    features = stage(
        hindsight.build_score_features(daily_scores, cutoffs)
        .join(activity, hindsight.FEATURE_KEY, "left")
        .join(outcomes, hindsight.FEATURE_KEY, "left")
        .fillna({"activity": 0.0})
        .withColumn("label", col("outcome") - col("recent_score")),
        "features",
        examples=count("label"),
    )

    current_features = features.rows.filter(col("cutoff") == as_of)
    if features.measured["examples"]:
        assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
        regression = LinearRegression(solver="normal", regParam=_REGULARISATION)
        model = Pipeline(stages=[assembler, regression]).fit(
            features.rows.dropna(subset="label")
        )
        predictions = model.transform(current_features)
    else:
        predictions = current_features.withColumn("prediction", lit(0.0))
    forecast = col("recent_score") + col("prediction")
    clipped_forecast = greatest(lit(0.0), least(lit(100.0), forecast))
    return predictions.select(
        "qiye_id", "last_score", clipped_forecast.alias("predicted_score")
    )


def score_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = hindsight.DEFAULT_AS_OF,
) -> DataFrame:
    """Forecast each company's mean score after the run date and attach actuals where available."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("actual_score")) ** 2))

    daily_scores = materialize(
        aggregate_daily_scores(read_table(spark, data_dir, "company_scores")),
        "daily_scores",
    )
    holdout = daily_scores.filter(col("record_date") > run_date)
    forecasts = stage(
        forecast_scores(
            daily_scores, read_table(spark, data_dir, "landed_events"), run_date
        )
        .join(
            holdout.groupBy("qiye_id").agg(_mean_score().alias("actual_score")),
            "qiye_id",
            "left",
        )
        .select("qiye_id", "last_score", "actual_score", "predicted_score"),
        "forecasts",
        compared=count("actual_score"),
        forecast_rmse=rmse("predicted_score"),
        last_score_rmse=rmse("last_score"),
    )
    report_metrics(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/score_forecast",
        forecasts.measured,
    )
    return forecasts.rows
