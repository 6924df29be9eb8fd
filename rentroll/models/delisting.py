"""Logistic regression model for the probability that a listing is delisted next month.

Features are point-in-time correct: they use only the row's own month and earlier ones, so a score
never changes when later months arrive.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.models.storage import record_metrics, overwrite_table
from rentroll.operators.lifecycle import adjacent_month_value, months_seen
from rentroll.sources.scratch import materialize
from rentroll.sources.warehouse import Warehouse

# Log and arctan transforms dampen outliers, so that a misparsed value cannot dominate the fit.
_LOG_RENT_PER_SQM = "ln(price / sqm)"
_FEATURES = {
    "log_price": "ln(price)",
    "log_sqm": "ln(sqm)",
    "log_rooms": "log1p(rooms)",
    "dearness_in_area": f"atan(4 * ({_LOG_RENT_PER_SQM} - area_level))",
    "log_months_seen": "ln(months_seen)",
    "price_was_cut": "if(price < earlier_price, 1, 0)",
}
_INTERCEPT = "intercept"


def build_examples(monthly: DataFrame) -> DataFrame:
    """Build one example per listing and month, with its features in ``inputs`` and its label in ``gone``.

    ``gone`` is true if the listing is absent the next month, and null if that is not yet known.
    """
    listing_months = materialize(
        monthly.select(
            *("listing_id", "month", "freguesia", "price", "sqm", "rooms"),
            months_seen().alias("months_seen"),
            adjacent_month_value("price", -1).alias("earlier_price"),
            adjacent_month_value("month", 1).isNull().alias("gone"),
        )
    )
    # An exact median buffers a count per distinct value; rounding to two decimals limits that to a few hundred.
    area_level = F.expr(f"median(round({_LOG_RENT_PER_SQM}, 2)) AS area_level")
    area_levels = materialize(
        listing_months.groupBy("freguesia", "month").agg(area_level)
    )
    return listing_months.join(area_levels, ["freguesia", "month"]).select(
        "listing_id",
        "month",
        F.when(
            F.col("month") < area_levels.select(F.max("month")).scalar(), F.col("gone")
        ).alias("gone"),
        F.array(
            *[F.expr(expression).cast("double") for expression in _FEATURES.values()]
        ).alias("inputs"),
    )


def train(warehouse: Warehouse, training: DataFrame) -> None:
    """Fit the model on the labelled examples and overwrite the ``delisting_model`` table."""
    labelled = training.dropna(subset="gone").select(
        F.col("gone").cast("double").alias("label"),
        array_to_vector("inputs").alias("features"),
    )
    if labelled.isEmpty():
        raise ValueError("there are no listings with a known outcome to learn from")
    model = LogisticRegression(family="binomial", regParam=1e-4).fit(labelled)
    terms = [
        *zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True),
        (_INTERCEPT, model.intercept),
    ]
    overwrite_table(warehouse, "delisting_model", terms)


def predict(warehouse: Warehouse, examples: DataFrame) -> DataFrame:
    """Score ``examples`` with the stored model, replacing the ``inputs`` column with ``probability``."""
    weights = dict(warehouse.read("delisting_model").collect())
    logit = sum(
        (F.col("inputs")[i] * weights[term] for i, term in enumerate(_FEATURES)),
        F.lit(weights[_INTERCEPT]),
    )
    return examples.withColumn("probability", 1 / (1 + F.exp(-logit))).drop("inputs")


def evaluate(warehouse: Warehouse, predictions: DataFrame) -> None:
    """Record the ROC AUC, mean predicted probability and observed delisting rate of the labelled predictions."""
    labelled = predictions.dropna(subset="gone").select(
        "probability", F.col("gone").cast("double").alias("label")
    )
    metrics = labelled.agg(
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("share_gone"),
    ).first()
    auc = None
    if metrics.share_gone not in (None, 0, 1):
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            labelled
        )
    record_metrics(
        warehouse, "delisting_model_scores", {"area_under_roc": auc, **metrics.asDict()}
    )
