"""Predict the probability that an active company closes, using logistic regression."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    log,
    log1p,
)

from noticemill.functions.labels import NEGATIVE, POSITIVE
from noticemill.plans.models import hindsight
from noticemill.plans.scores.records import (
    aggregate_daily_scores,
    aggregate_daily_status,
)
from noticemill.plans.vocabulary import with_sentiment
from noticemill.sources.metrics import report_metrics
from noticemill.sources.scratch import materialize, stage
from noticemill.sources.tables import read_table
from noticemill.sources.warehouse import resolve_output_dir

# All features are scaled so that 0 is a neutral default for missing values.
_FEATURE_COLUMNS = [
    "level",
    "trend",
    "silence",
    "negative_share",
    "positive_share",
    "horizon",
]
_SCORE_MIDPOINT = 50
# Added to the denominator of sentiment shares to smooth them for companies with few events.
_EVENT_PSEUDOCOUNT = 3
_REGULARISATION = 0.005


def build_closure_features(
    daily_status: DataFrame,
    daily_scores: DataFrame,
    events: DataFrame,
    cutoffs: Sequence[date],
) -> DataFrame:
    """Build features at each cutoff for companies with only active records up to that date.

    ``events`` must contain the recent events for each cutoff, with their sentiment.
    """
    always_active = (
        hindsight.expand_by_cutoff(daily_status, col("record_date"), cutoffs)
        .filter(col("age") >= 0)
        .groupBy(hindsight.FEATURE_KEY)
        .agg(
            bool_and("all_live").alias("all_live"), log1p(F.min("age")).alias("silence")
        )
        .filter("all_live")
    )

    def sentiment_share(sentiment: str) -> Column:
        return count_if(col("event_property") == sentiment) / (
            count("*") + _EVENT_PSEUDOCOUNT
        )

    sentiment_features = events.groupBy(hindsight.FEATURE_KEY).agg(
        sentiment_share(NEGATIVE).alias("negative_share"),
        sentiment_share(POSITIVE).alias("positive_share"),
    )
    return (
        always_active.join(
            hindsight.build_score_features(daily_scores, cutoffs),
            hindsight.FEATURE_KEY,
            "left",
        )
        .join(sentiment_features, hindsight.FEATURE_KEY, "left")
        .withColumns(
            {"level": col("recent_score") - _SCORE_MIDPOINT, "horizon": lit(0.0)}
        )
        .select(*hindsight.FEATURE_KEY, *_FEATURE_COLUMNS)
        .fillna(0.0)
    )


def train_closure_model(
    features: DataFrame, daily_status: DataFrame, cutoffs: Sequence[date]
) -> PipelineModel:
    """Train on features from earlier cutoffs, labelled with closures observed by the last cutoff."""
    as_of = max(cutoffs)
    closures = (
        hindsight.get_observed_outcomes(daily_status.filter(~col("all_live")), cutoffs)
        .select(*hindsight.FEATURE_KEY, lit(1).alias("label"))
        .distinct()
    )
    # The latest training cutoff is observed for only part of the horizon, so it has fewer closures.
    observed_fraction = least(
        datediff(lit(as_of), "cutoff") / hindsight.HORIZON_DAYS, lit(1.0)
    )
    examples = (
        features.filter(col("cutoff") < as_of)
        .withColumn("horizon", log(observed_fraction))
        .join(closures, hindsight.FEATURE_KEY, "left")
    )
    # Laplace smoothing: add one all-zero example per class so training works on a short history.
    prior = features.sparkSession.range(2, numPartitions=1).toDF("label")
    training = examples.unionByName(prior, allowMissingColumns=True).select(
        *_FEATURE_COLUMNS, "label"
    )
    staged_training = stage(training.fillna(0), "examples")
    assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
    regression = LogisticRegression(regParam=_REGULARISATION)
    model = Pipeline(stages=[assembler, regression]).fit(staged_training.rows)
    staged_training.discard()
    return model


def _predict_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    risk = vector_to_array(col("probability"))[1]
    return model.transform(features).select("qiye_id", risk.alias("risk"))


def predict_closure_risk(
    model_path: str,
    scores: DataFrame,
    landed: DataFrame,
    vocabulary: DataFrame,
    as_of: date,
) -> DataFrame:
    """Load a saved model and return (qiye_id, risk) for companies active on ``as_of``."""
    events = with_sentiment(hindsight.get_recent_events(landed, [as_of]), vocabulary)
    features = build_closure_features(
        aggregate_daily_status(scores), aggregate_daily_scores(scores), events, [as_of]
    )
    return _predict_risk(PipelineModel.load(model_path), features)


def closure_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = hindsight.DEFAULT_AS_OF,
) -> DataFrame:
    """Predict closure risk for companies active on the run date and attach the actual outcomes."""
    output_path = f"{resolve_output_dir(spark, out_dir)}/closure_risk"
    scores = read_table(spark, data_dir, "company_scores")
    landed = read_table(spark, data_dir, "landed_events")
    vocabulary = read_table(spark, data_dir, "event_types")
    daily_status = materialize(aggregate_daily_status(scores), "statuses")
    cutoffs = [run_date, *hindsight.get_training_cutoffs(daily_status, run_date)]
    events = with_sentiment(hindsight.get_recent_events(landed, cutoffs), vocabulary)
    features = build_closure_features(
        daily_status, aggregate_daily_scores(scores), events, cutoffs
    )
    features = materialize(features, "features")
    train_closure_model(features, daily_status, cutoffs).write().overwrite().save(
        f"{output_path}/model"
    )
    # Score with the saved model, as later runs do. Reloading also drops the training summary.
    model = PipelineModel.load(f"{output_path}/model")

    outcomes = (
        daily_status.filter(col("record_date") > run_date)
        .groupBy("qiye_id")
        .agg(bool_or(~col("all_live")).alias("closed_later"))
    )
    predictions = stage(
        _predict_risk(model, features.filter(col("cutoff") == run_date))
        .join(outcomes, "qiye_id", "left")
        .fillna({"closed_later": False})
        .select("qiye_id", "closed_later", "risk"),
        "risks",
        closed=count_if("closed_later"),
        still_live=count_if(~col("closed_later")),
    )
    auc = None
    if all(predictions.measured.values()):
        labelled = predictions.rows.withColumn(
            "label", col("closed_later").cast("double")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
    report_metrics(spark, output_path, {**predictions.measured, "area_under_roc": auc})
    return predictions.rows
