"""Machine learning jobs on usage data. Each writes its results and, where available, evaluation metrics."""

import logging
from datetime import UTC, date, datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roamledger.models import commitment_risk, forecast, segments
from roamledger.session import checkpointed
from roamledger.sources.store import Store

logger = logging.getLogger(__name__)

# Store metadata key for the directory of the latest saved model, relative to ``out_dir``.
RISK_MODEL = "commitment_risk_model"

DEFAULT_FORECAST_CUTOFF = date(2025, 10, 1)
DEFAULT_RISK_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)
DEFAULT_RISK_HORIZON = datetime(2026, 1, 1, tzinfo=UTC)


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_FORECAST_CUTOFF,
    months: int = 3,
) -> DataFrame:
    """Forecast volume per network pair and service for ``months`` months from ``cutoff``; evaluate against actuals."""
    store = Store(spark, data_dir, out_dir)
    with store.transaction() as transaction:
        predictions = forecast.forecast_volumes(
            store.read("monthly_usage"), cutoff, months
        )
        forecasts = transaction.replace("volume_forecasts", predictions).result()
        metrics_future = transaction.replace(
            "volume_forecast_errors", forecast.evaluate_forecasts(forecasts)
        )
    logger.info("forecast errors: %s", metrics_future.result().first().asDict())
    return forecasts.drop("baseline_volume")


def commitment_miss_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = DEFAULT_RISK_CUTOFF,
    horizon: datetime = DEFAULT_RISK_HORIZON,
) -> DataFrame:
    """Predict from a deal's first months whether each volume commitment will be missed.

    The model is trained on deals that ended before ``cutoff``. It is then saved and reloaded to score the
    deals that end between ``cutoff`` and ``horizon``, inclusive.
    """
    store = Store(spark, data_dir, out_dir)
    deals = store.read("deals").filter(
        (col("end_period") < cutoff) | (col("end_period") <= horizon)
    )
    examples = checkpointed(
        commitment_risk.build_commitment_examples(deals, store.read("monthly_usage"))
    )
    model = commitment_risk.train_risk_model(
        examples.filter(col("end_period") < cutoff)
    )
    with store.transaction() as transaction:
        if model is not None:
            model_dir = transaction.marks[RISK_MODEL] = store.unused_folder(RISK_MODEL)
            model.save(f"{store.out_dir}/{model_dir}")
            model = LogisticRegressionModel.load(f"{store.out_dir}/{model_dir}")
        predictions = commitment_risk.score(
            examples.filter(col("end_period") >= cutoff), model
        )
        risks = transaction.replace("commitment_risks", predictions).result()
        metrics_future = transaction.replace(
            "commitment_risk_quality", commitment_risk.evaluate_predictions(risks)
        )
    logger.info("commitment risk quality: %s", metrics_future.result().first().asDict())
    return risks


def pair_traffic_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segment_count: int = 4,
    min_lines: int = 20,
) -> DataFrame:
    """Cluster network pairs into segments by service mix, and write the cluster centroids."""
    store = Store(spark, data_dir, out_dir)
    segmented = segments.segment_pairs(
        segments.compute_service_mix(store.read("usage_lines"), min_lines),
        segment_count,
    )
    store.save("segment_centres", segments.segment_centres(segmented))
    return segmented
