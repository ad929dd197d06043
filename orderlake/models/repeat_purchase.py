"""Repeat-purchase propensity model."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.periods import day_number, day_number_of, start_of_day
from orderlake.sources.scratch import materialize_with_metrics

_FEATURES = ["silence", "tenure", "orders", "recent_orders", "overdue"]

# An order's recency weight decays to 1/e after this many days.
_RECENT_DAYS = 60
_USUAL_GAP_DAYS = 30

# Coefficients vary slightly with row order, so round them to keep scores reproducible.
_COEFFICIENT_DIGITS = 5


def repeat_purchase_model(orders: DataFrame, start: date, end: date) -> DataFrame:
    """Predict the ``probability`` that each existing customer orders between ``start`` and ``end``.

    Trains a logistic regression on the preceding period, whose labels are known by ``start``.
    Later orders are only used to populate ``ordered_again`` for evaluation. ``end`` is exclusive.
    """
    examples, metrics = materialize_with_metrics(
        _build_examples(orders, start, end),
        "repeat-examples",
        known=F.count_if("is_past"),
        returned=F.count_if(F.col("is_past") & F.col("ordered_again")),
    )
    if 0 < metrics["returned"] < metrics["known"]:
        probability = _fit_logistic_regression(
            examples.filter("is_past"), metrics["known"]
        )
    else:
        probability = F.lit((metrics["returned"] + 1) / (metrics["known"] + 2))
    scoring_df = examples.filter(~F.col("is_past"))
    return scoring_df.select(
        "customer_id", probability.alias("probability"), "ordered_again"
    )


def _build_examples(orders: DataFrame, start: date, end: date) -> DataFrame:
    """Build customer features and labels as of ``start`` and one period earlier (``is_past``)."""
    period_days = (end - start).days
    cutoff = F.lit(day_number_of(start)) - F.when(
        F.col("is_past"), period_days
    ).otherwise(0)
    age = F.col("age")
    prior_order_age = F.when(age > 0, age)
    recency = F.min(prior_order_age)
    tenure = F.max(prior_order_age)
    order_count = F.count(prior_order_age)
    smoothed_gap = (tenure - recency + _USUAL_GAP_DAYS) / order_count
    recent_orders = F.sum(F.floor(1e6 * F.exp(-prior_order_age / _RECENT_DAYS))) / 1e6
    features = [recency, tenure, order_count, recent_orders, recency / smoothed_gap]
    return (
        orders.filter(
            F.col("customer_id").isNotNull() & (F.col("order_date") < start_of_day(end))
        )
        .withColumn("is_past", F.explode(F.lit([True, False])))
        .withColumn("age", cutoff - day_number())
        .filter(age > -period_days)
        .groupBy("customer_id", "is_past")
        .agg(
            (F.min(age) <= 0).alias("ordered_again"),
            *(
                F.when(order_count > 0, F.log1p(v)).alias(name)
                for name, v in zip(_FEATURES, features)
            ),
        )
        .filter(F.col("orders").isNotNull())
    )


def _fit_logistic_regression(examples: DataFrame, num_examples: int) -> Column:
    """Fit the model and return its predicted probability as a column expression."""
    labelled = examples.withColumn("label", F.col("ordered_again").cast("double"))
    training_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        labelled
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1 / num_examples, tol=1e-3
    )
    model = regression.fit(training_df)
    weights = model.coefficients.toArray().round(_COEFFICIENT_DIGITS).tolist()
    terms = (F.col(name) * weight for name, weight in zip(_FEATURES, weights))
    return 1 / (1 + F.exp(-sum(terms, round(model.intercept, _COEFFICIENT_DIGITS))))
