"""Market model queries that train, persist and apply each model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentroll.models import (
    delisting,
    fair_rent,
    forecast,
    hedonic,
    repeat_index,
    segments,
)
from rentroll.operators.market import compute_monthly_medians
from rentroll.operators.observations import filter_plausible_listings
from rentroll.queries.listings import read_current_listings, read_monthly_listings
from rentroll.sources.scratch import materialize
from rentroll.sources.warehouse import Warehouse


def repeat_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market-wide rent index from listings observed in more than one month."""
    return repeat_index.repeat_index(read_monthly_listings(spark, data_dir))


def hedonic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a hedonic regression per area to estimate the effect of floor area, rooms and amenities on rent."""
    return hedonic.fit(
        Warehouse.temporary(spark),
        filter_plausible_listings(
            read_current_listings(spark, data_dir, through="has_lift")
        ),
    )


def rent_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 11, 1)
) -> DataFrame:
    """Train the fair rent model on listings first seen before ``cutoff`` and predict rents for the rest."""
    warehouse = Warehouse.temporary(spark)
    listings_df = materialize(
        filter_plausible_listings(
            read_current_listings(spark, data_dir, through="has_lift")
        )
    )
    is_train = F.col("first_seen").cast("date") < cutoff
    if listings_df.filter(~is_train).isEmpty():
        return spark.createDataFrame(
            [], "listing_id string, price int, predicted_price double"
        )
    fair_rent.train(warehouse, listings_df.filter(is_train))
    predictions_df = fair_rent.predict(warehouse, listings_df.filter(~is_train))
    fair_rent.evaluate(warehouse, listings_df.filter(is_train), predictions_df)
    return predictions_df.select("listing_id", "price", "predicted_price")


def delisting_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 11, 1)
) -> DataFrame:
    """Train a next-month delisting classifier on the months before ``cutoff`` and score the remaining months."""
    warehouse = Warehouse.temporary(spark)
    examples_df = delisting.build_examples(read_monthly_listings(spark, data_dir))
    is_train = F.col("month") < cutoff
    if examples_df.filter(~is_train).isEmpty():
        return spark.createDataFrame(
            [], "listing_id string, month date, gone boolean, probability double"
        )
    delisting.train(warehouse, examples_df.filter(is_train))
    predictions_df = delisting.predict(warehouse, examples_df.filter(~is_train))
    delisting.evaluate(warehouse, predictions_df.filter(F.col("month") == cutoff))
    return predictions_df


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into six segments by floor area, rooms and rent per square metre."""
    warehouse = Warehouse.temporary(spark)
    current_df = read_current_listings(spark, data_dir, through="rooms")
    listings_df = materialize(
        filter_plausible_listings(current_df).select(
            "listing_id", "price", "rooms", "sqm"
        )
    )
    if listings_df.isEmpty():
        return listings_df.withColumn("segment", F.lit(None).cast("int"))
    segments.train(warehouse, listings_df)
    return segments.assign(warehouse, listings_df)


def area_rent_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2023, 10, 1)
) -> DataFrame:
    """Backtest a three-month forecast of each area's median rent per square metre, beginning at ``start``."""
    return forecast.backtest(
        Warehouse.temporary(spark),
        compute_monthly_medians(read_monthly_listings(spark, data_dir)),
        start,
    )
