"""Top-down monthly revenue forecasting.

Monthly revenue per country is mostly noise, so trend and seasonality are fitted at store level, where the noise
averages out, and the forecast is then allocated to countries. Each allocation blends the country's recency-weighted
revenue share with its share of the same month last year. The blend weight is chosen by backtesting on the previous
year, so country-specific seasonality counts only to the extent that it has recurred. Last year's revenue scaled by
store-wide growth is another candidate in the same backtest.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.functions.money import sum_or_zero
from tunetally.reports.measures import monthly_revenue
from tunetally.scratch import materialize
from tunetally.sources.store import Source, Store

# Fraction of last year's growth that is expected to continue.
_TREND_DAMPING = 0.8
# Weight of each year relative to the next when estimating seasonality and a country's overall revenue share.
_YEAR_DECAY = 0.5
_BLEND_CANDIDATES = [step / 10 for step in range(11)]


def forecast_country_revenue(
    spark: SparkSession,
    source: Source,
    year: int = 2026,
    history_years: int | None = None,
) -> DataFrame:
    """Return forecast, actual and prior-year revenue for each month of ``year`` and each country with earlier sales.

    The forecast uses only invoices from before ``year``, limited to the last ``history_years`` if given.
    Duplicate rows count once.
    """
    if history_years is not None and history_years < 1:
        raise ValueError("A forecast needs at least one year of history")
    monthly_df = materialize(monthly_revenue(Store(spark, source).once("invoices")))
    blends = [
        (1 - weight) * F.col("steady") + weight * F.col("seasonal")
        for weight in _BLEND_CANDIDATES
    ]
    candidates = [
        F.greatest(candidate, F.lit(0.0)) for candidate in (*blends, F.col("grown"))
    ]
    abs_errors = [
        sum_or_zero(F.abs(candidate - F.col("actual_revenue")))
        for candidate in candidates
    ]
    best = candidates[
        np.round(
            _allocate_forecast(monthly_df, year - 1, history_years)
            .agg(*abs_errors)
            .first(),
            2,
        ).argmin()
    ]
    forecast = _allocate_forecast(monthly_df, year, history_years).withColumn(
        "forecast_revenue", best
    )
    return forecast.drop("steady", "seasonal", "grown")


def forecast_store_revenue(history: np.ndarray) -> np.ndarray:
    """Forecast the next twelve months using a damped trend and multiplicative seasonality.

    ``history`` has one row of monthly revenue per year, oldest first. Months before the first sale are skipped. Later
    months without revenue count as 0 for seasonality but are excluded from growth, which is measured on the months
    with sales in both of the years being compared.
    """
    history = history.clip(min=0)
    is_open = history.cumsum().reshape(history.shape) > 0
    if is_open.sum() < 12:
        return np.full(12, history.sum() / max(is_open.sum(), 1))
    revenue = history[history.any(axis=1)]
    is_open = is_open[history.any(axis=1)]
    if len(revenue) < 2 or not history[-1].any():
        return history[-1]

    comparable = (revenue[1:] > 0) & (revenue[:-1] > 0)
    comparable[~comparable.any(axis=1)] = True
    levels = np.cumprod(
        [
            1,
            *revenue[1:].sum(axis=1, where=comparable)
            / revenue[:-1].sum(axis=1, where=comparable),
        ]
    )
    midyear_offset = (np.arange(12) - 5.5) / 12
    trends = levels[:, None] * np.exp(
        np.gradient(np.log(levels)).clip(-1, 1)[:, None] * midyear_offset
    )
    weights = _YEAR_DECAY ** np.arange(len(revenue))[::-1]
    seasonality = weights @ revenue / (weights @ (trends * is_open))
    projected_trend = levels[-1] + _TREND_DAMPING * (levels[-1] - levels[-2]) * (
        1 + midyear_offset
    )
    return (projected_trend * seasonality).clip(min=0)


def _allocate_forecast(
    monthly_df: DataFrame, year: int, history_years: int | None
) -> DataFrame:
    """Allocate the store forecast for ``year`` to countries by three methods: ``steady``, ``seasonal``, ``grown``."""
    years_back = year - F.year("month_start")
    month = F.month("month_start")
    is_training = (
        years_back >= 1
        if history_years is None
        else years_back.between(1, history_years)
    )
    training_months = (
        monthly_df.where(is_training)
        .groupBy(years_back, month)
        .sum("revenue")
        .collect()
    )
    history = np.zeros(
        (max((year_lag for year_lag, _, _ in training_months), default=1), 12)
    )
    for year_lag, month_number, total in training_months:
        history[-year_lag, month_number - 1] = total
    forecast = forecast_store_revenue(history)

    def sum_revenue_if(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("revenue"))).cast("double")

    def get_scale_factor(base_revenue: np.ndarray) -> Column:
        factors = np.divide(
            forecast, base_revenue, out=np.zeros(12), where=base_revenue > 0
        )
        return F.element_at(F.lit(factors.tolist()), F.col("target_month"))

    is_target_month = month == F.col("target_month")
    targets = monthly_df.withColumn(
        "target_month", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
    countries = targets.groupBy("billing_country", "target_month").agg(
        sum_revenue_if((years_back == 0) & is_target_month).alias("actual_revenue"),
        sum_revenue_if((years_back == 1) & is_target_month).alias("last_year_revenue"),
        sum_or_zero(
            F.when(is_training, F.col("revenue") * F.pow(_YEAR_DECAY, years_back))
        ).alias("recent_revenue"),
        F.bool_or(years_back > 0).alias("has_history"),
    )
    store_recent_revenue = history.sum(axis=1) @ _YEAR_DECAY ** np.arange(
        len(history), 0, -1
    )
    growth = forecast.sum() / history[-1].sum() if history[-1].sum() > 0 else 1
    return countries.where("has_history").select(
        "billing_country",
        F.make_date(F.lit(year), "target_month", F.lit(1)).alias("month_start"),
        "actual_revenue",
        "last_year_revenue",
        (F.col("recent_revenue") * get_scale_factor(store_recent_revenue)).alias(
            "steady"
        ),
        (F.col("last_year_revenue") * get_scale_factor(history[-1])).alias("seasonal"),
        (F.col("last_year_revenue") * float(growth)).alias("grown"),
    )
