"""Repeat purchase prediction for identifying buyers at risk of churn."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.dates import truncate_to_day
from tunetally.reports.measures import dated_purchases
from tunetally.scratch import materialize
from tunetally.sources.store import Source, Store


def predict_repeat_purchase(
    spark: SparkSession,
    source: Source,
    cutoff: str = "2026-07-01",
    months: int = 6,
    training_periods: int = 2,
) -> DataFrame:
    """Return each existing buyer's ``probability`` of buying within ``months`` from ``cutoff``, and the actual outcome.

    A logistic regression is trained on buyer snapshots at ``training_periods`` earlier cutoffs, ``months`` apart, whose
    labels were all known by ``cutoff``. Two six-month periods cover a full seasonal cycle. If the labels have fewer
    than two classes, the probability falls back to exponential decay, halving with every 180 days of inactivity.
    Invoices from ``cutoff`` onward are used only for ``bought_again``. Duplicate rows count once.
    """
    if training_periods < 1:
        raise ValueError("The model needs at least one period to learn from")
    purchases = dated_purchases(Store(spark, source))
    snapshots = materialize(
        _build_buyer_features(
            purchases, date.fromisoformat(cutoff), months, training_periods
        )
    )
    probability = _fit_model(snapshots.where(F.col("periods_back") > 0))
    current = snapshots.where(F.col("periods_back") == 0)
    return current.select(
        "customer_id",
        "purchase_count",
        "recency_days",
        "bought_again",
        probability.alias("probability"),
    )


def _build_buyer_features(
    purchases: DataFrame, cutoff: date, months: int, training_periods: int
) -> DataFrame:
    """Build point-in-time features and the ``bought_again`` label per buyer at ``cutoff`` and each earlier cutoff."""
    exploded = purchases.withColumn(
        "periods_back", F.explode(F.sequence(F.lit(0), F.lit(training_periods)))
    )
    day = truncate_to_day("invoice_date")
    start = F.add_months(F.lit(cutoff), -months * F.col("periods_back"))
    age_days = F.when(day < start, F.datediff(start, day))
    buyers = exploded.groupBy("customer_id", "periods_back").agg(
        F.count(age_days).alias("purchase_count"),
        F.min(age_days).alias("recency_days"),
        F.max(age_days).alias("tenure_days"),
        F.count_if(age_days <= 90).alias("last_quarter"),
        F.count_if(age_days <= 365).alias("last_year"),
        F.bool_or((day >= start) & (day < F.add_months(start, months))).alias(
            "bought_again"
        ),
    )
    return buyers.where(F.col("purchase_count") > 0)


def _fit_model(examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression over buyer features."""
    if examples.select(F.count_distinct("bought_again")).first()[0] < 2:
        return F.pow(0.5, F.col("recency_days") / 180)

    missed_purchases = (
        F.col("recency_days") * F.col("purchase_count") / (F.col("tenure_days") + 30)
    )
    raw_features = [
        "recency_days",
        "tenure_days",
        "purchase_count",
        "last_quarter",
        "last_year",
        missed_purchases,
    ]
    features = {
        f"feature_{n}": F.log1p(feature) for n, feature in enumerate(raw_features)
    }
    features["silence"] = F.sqrt("recency_days")
    training_df = examples.withColumns(
        {**features, "label": F.col("bought_again").cast("double")}
    )
    training_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training_df)
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training_df)
    terms = [
        float(weight) * value
        for weight, value in zip(model.coefficients, features.values())
    ]
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))
