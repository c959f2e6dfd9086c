"""Estimate the risk of missing a volume commitment from the first months of its deal."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    median,
    month,
    pi,
)

from roamledger.functions.months import (
    MICROS_PER_DAY,
    first_month_from,
    count_month_starts,
    utc_month,
)
from roamledger.operators.attainment import (
    ENTRY_KEY,
    compute_volume_attainment,
    get_volume_commitments,
)

EARLY_DAYS = 90

# Clipped log ratios of the mean and median early monthly volume to the pro rata monthly target,
# followed by a cyclical encoding of where the early months fall in the travel season.
_FEATURES = (
    "ln(least(greatest(nanvl(early_volume / early_months / pace, 1), 0.05), 20))",
    "ln(least(greatest(nanvl(usual_volume / pace, 1), 0.05), 20))",
    "sin(season) * unseen_share",
    "cos(season) * unseen_share",
)


def build_commitment_examples(deals: DataFrame, monthly: DataFrame) -> DataFrame:
    """Build one example per measurable volume commitment, with ``end_period``, the ``missed`` label and ``features``.

    Features use only the deal's terms and rows dated less than 90 days after its start.
    """
    key_columns = ["contract_uuid", "commitment_uuid"]
    early_end_sql = f"timestamp_micros(unix_micros(start_period) + {EARLY_DAYS * MICROS_PER_DAY} - 1)"
    totals = monthly.groupBy(*key_columns, "usage_month").agg(
        F.sum("volume").alias("volume")
    )
    early_usage = (
        totals.join(deals.select("contract_uuid", "start_period"), "contract_uuid")
        .filter(f"usage_month <= {early_end_sql}")
        .groupBy(*key_columns, utc_month(col("usage_month")))
        .agg(F.sum("volume").alias("volume"))
        .groupBy(*key_columns)
        .agg(
            F.sum("volume").alias("early_volume"),
            median("volume").alias("usual_volume"),
        )
    )
    start = col("start_period")
    end = col("end_period")
    labels = (
        compute_volume_attainment(deals, totals)
        .filter("met IS NOT NULL")
        .selectExpr(*ENTRY_KEY, "NOT met AS missed")
    )
    return (
        get_volume_commitments(deals)
        .join(early_usage, key_columns, "left")
        .join(labels, list(ENTRY_KEY))
        .withColumns(
            {
                "early_volume": coalesce("early_volume", lit(0.0)),
                "usual_volume": coalesce("usual_volume", lit(0.0)),
                "months": greatest(count_month_starts(start, end), lit(1)),
                "early_months": greatest(
                    count_month_starts(start, least(end, expr(early_end_sql))), lit(1)
                ),
                "season": month(first_month_from(start)) * pi() / 6,
            }
        )
        .selectExpr(
            "*",
            "greatest(target, 1e-9) / months AS pace",
            "1 - early_months / months AS unseen_share",
        )
        .select(
            *ENTRY_KEY,
            end,
            "missed",
            array_to_vector(expr(f"array({', '.join(_FEATURES)})")).alias("features"),
        )
    )


def _has_both_classes(examples: DataFrame) -> bool:
    return bool(examples.agg(bool_or("missed") & ~bool_and("missed")).first()[0])


def train_risk_model(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression. Return None unless the examples include both met and missed commitments."""
    if not _has_both_classes(examples):
        return None
    estimator = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
    return estimator.fit(examples.withColumn("label", col("missed").cast("double")))


def score(examples: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Predict each example's ``miss_probability``, defaulting to 0.5 if there is no model."""
    if model is None:
        return examples.select(*ENTRY_KEY, "missed", lit(0.5).alias("miss_probability"))
    # Round for reproducibility: the last digits depend on the order in which tasks' partial sums are merged.
    probability = F.round(vector_to_array(col("probability"))[1], 8)
    return model.transform(examples).select(
        *ENTRY_KEY, "missed", probability.alias("miss_probability")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the counts of missed and met examples, the ROC AUC and the Brier score."""
    labelled = predictions.selectExpr(
        "miss_probability AS rawPrediction", "DOUBLE(missed) AS label"
    )
    auc = (
        BinaryClassificationEvaluator(numBins=0).evaluate(labelled)
        if _has_both_classes(predictions)
        else None
    )
    return predictions.agg(
        count_if("missed").alias("missed_examples"),
        count_if(~col("missed")).alias("met_examples"),
        lit(auc).cast("double").alias("area_under_roc"),
        expr("avg(pow(miss_probability - INT(missed), 2)) AS brier_score"),
    )
