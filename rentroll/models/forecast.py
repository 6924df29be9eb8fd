"""Monthly forecasts of rent per square metre for each area.

Log rent is modelled as a per-area intercept plus a market-wide linear trend. An area's latest residual
(``departure``) from that trend decays each month, as the listings that caused it leave the market. The
trend and the decay rate are both estimated from historical data. ``levels`` is the output of
:func:`rentroll.operators.market.compute_monthly_medians`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentroll.functions.dates import first_of_month, month_index
from rentroll.models.storage import record_metrics
from rentroll.sources.scratch import materialize
from rentroll.sources.warehouse import Warehouse


def forecast(
    levels: DataFrame, start: date, months: int = 3, outlier_scale: float = 0.5
) -> DataFrame:
    """Return a ``forecast`` per area for ``months`` months from ``start``, fitted on earlier months only.

    ``baseline`` repeats the area's last observed level, and ``persistence`` is the fraction of a residual that
    carries over to the next month. Outliers are down-weighted rather than dropped: a month's weight falls the further
    it is from the area's median level and the fewer listings it has. A month with a single listing that is
    ``outlier_scale`` from the median in log space gets half weight.
    """
    start = F.lit(first_of_month(start))
    by_area = Window.partitionBy("freguesia")
    outlier_score = (
        (F.col("y") - F.percentile_approx("y", 0.5).over(by_area)) / outlier_scale
    ) ** 6 / F.sqrt("listings")

    def weighted_mean(column: str) -> Column:
        return F.sum(F.col("weight") * F.col(column)).over(by_area) / F.sum(
            "weight"
        ).over(by_area)

    history = materialize(
        levels.filter(F.col("month") < start)
        .withColumn("start", start)
        .withColumns(
            {
                "t": month_index("month") - month_index("start"),
                "y": F.log("median_per_sqm"),
            }
        )
        .withColumn("trust", 1 / (1 + outlier_score))
        .withColumn("weight", F.col("listings") * F.col("trust"))
        .withColumns({"mean_t": weighted_mean("t"), "mean_y": weighted_mean("y")})
    )
    slope_expr = "sum(weight * (t - mean_t) * (y - mean_y)) / (sum(weight * pow(t - mean_t, 2)) + 1)"
    trend = F.col("mean_y") + (history.selectExpr(slope_expr).first()[0] or 0.0) * (
        F.col("t") - F.col("mean_t")
    )
    history = history.withColumn("departure", F.col("y") - trend)
    persistence = _estimate_persistence(history)

    def decay(state: Column, t: Column) -> Column:
        return state["departure"] * F.pow(F.lit(persistence), t - state["t"])

    def update_state(state: Column, current: Column) -> Column:
        smoothed = current["trust"] * current["departure"] + (
            1 - current["trust"]
        ) * decay(state, current["t"])
        return current.withField("departure", smoothed)

    observations = F.sort_array(F.collect_list(F.struct("t", "departure", "trust")))
    latest_state = F.aggregate(
        observations, observations[0].withField("departure", F.lit(0.0)), update_state
    )
    return (
        history.groupBy("freguesia", "mean_t", "mean_y")
        .agg(
            latest_state.alias("latest"),
            F.max_by("median_per_sqm", "month").alias("baseline"),
        )
        .withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .withColumns(
            {
                "month": F.add_months(start, "t"),
                "forecast": F.exp(trend + decay(F.col("latest"), F.col("t"))),
            }
        )
        .select(
            "freguesia",
            "month",
            "forecast",
            "baseline",
            F.lit(persistence).alias("persistence"),
        )
    )


def backtest(
    warehouse: Warehouse, levels: DataFrame, start: date, months: int = 3
) -> DataFrame:
    """Return the forecast joined to the ``actual`` levels, and record the listing-weighted model and baseline errors."""
    levels = materialize(levels)
    with_actuals = (
        forecast(levels, start, months)
        .join(
            levels.withColumnRenamed("median_per_sqm", "actual"),
            ["freguesia", "month"],
            "left",
        )
        .fillna(0, ["listings"])
    )
    errors = with_actuals.selectExpr(
        "sum(listings * abs(ln(forecast / actual))) AS model_error",
        "sum(listings * abs(ln(baseline / actual))) AS baseline_error",
    )
    record_metrics(warehouse, "forecast_scores", errors.first().asDict())
    return with_actuals.select("freguesia", "month", "forecast", "actual", "listings")


def _estimate_persistence(history: DataFrame) -> float:
    """Estimate the AR(1) coefficient of the monthly residuals by weighted regression, clipped to [0, 1].

    Residuals from an intercept fitted on ``n`` months bias the estimate down by about ``(1 + persistence) / (n - 1)``
    (Nickell, 1981), so that amount is added back.
    """
    by_area = Window.partitionBy("freguesia")
    previous = F.lag(F.struct("t", "departure", "trust")).over(by_area.orderBy("t"))
    pairs = history.withColumns(
        {"before": previous, "n": F.count("*").over(by_area)}
    ).filter("t = before.t + 1")
    slope, mean_length = pairs.selectExpr(
        "try_divide(sum(weight * before.trust * before.departure * departure),"
        " sum(weight * before.trust * pow(before.departure, 2)))",
        "sum(weight * n) / sum(weight)",
    ).first()
    return (
        0.0
        if slope is None
        else min(max(slope + (1 + slope) / (mean_length - 1), 0.0), 1.0)
    )
