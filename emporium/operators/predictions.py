"""What past orders tell about new ones: who will order again, and which amounts don't fit."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.times import seconds_between, ts_literal
from emporium.sources.files import scratch_table

HABITS = ("orders", "orders_lately", "since_last", "since_first")
PARTS = ("subtotal_amount", "discount_amount", "tax_amount", "shipping_cost")


def order_habits(orders: DataFrame, at: _dt.datetime, days: int) -> DataFrame:
    """Per customer with an order before ``at``, on a log scale: orders so far and in the last ``days``, days since the last and first."""
    age = seconds_between("order_date", ts_literal(at)) / 86400
    past = orders.where(F.col("order_date") < ts_literal(at)).select("customer_id", age.alias("age"))
    habits = F.count(F.lit(1)), F.count_if(F.col("age") <= days), F.min("age"), F.max("age")
    return past.groupBy("customer_id").agg(*[F.log1p(h).alias(name) for name, h in zip(HABITS, habits)])


def with_reorders(habits: DataFrame, orders: DataFrame, at: _dt.datetime, days: int) -> DataFrame:
    """``habits`` with ``reordered``: whether the customer ordered in the ``days`` from ``at`` on."""
    period = (F.col("order_date") >= ts_literal(at)) & (F.col("order_date") < ts_literal(at + _dt.timedelta(days=days)))
    buyers = orders.where(period).select("customer_id").distinct().withColumn("_bought", F.lit(True))
    return habits.join(buyers, "customer_id", "left").withColumn("reordered", F.coalesce("_bought", F.lit(False))).drop("_bought")


def reorder_chances(orders: DataFrame, cutoff: _dt.datetime, days: int = 90, periods: int = 2) -> DataFrame:
    """Per customer with an order before ``cutoff``: the chance of another within ``days``, and whether it came.

    A logistic regression learns from the last ``periods`` spans of ``days`` before the cutoff how habits at the
    start of a span go with orders in it. Orders from the cutoff on have no part in the chances. Where no
    customer had ordered before those spans, there is nothing to learn and every chance is 0.5.
    """
    orders = scratch_table(orders.where("order_date IS NOT NULL").select("customer_id", "order_date"), "orders")
    starts = [cutoff - _dt.timedelta(days=days * n) for n in range(1, periods + 1)]
    lessons = reduce(DataFrame.unionByName, [with_reorders(order_habits(orders, t, days), orders, t, days) for t in starts])
    now = with_reorders(order_habits(orders, cutoff, days), orders, cutoff, days)
    if lessons.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("probability"), "reordered")
    features = VectorAssembler(inputCols=list(HABITS), outputCol="features")
    lessons = features.transform(lessons).withColumn("label", F.col("reordered").cast("double"))
    model = LogisticRegression(family="binomial", regParam=1e-3).fit(lessons)
    # The coefficients are applied here because the model itself holds the session, which tasks can't always receive.
    odds = F.lit(model.intercept)
    for name, weight in zip(HABITS, model.coefficients):
        odds = odds + F.lit(float(weight)) * F.col(name)
    # Sums of a distributed fit differ in their last digits from run to run.
    chance = F.round(1 / (1 + F.exp(-odds)), 6)
    return now.select("customer_id", chance.alias("probability"), "reordered")


def unusual_amounts(orders: DataFrame, most: float = 0.009, factor: float = 2.0) -> DataFrame:
    """Orders with a ``score`` of how far their total lies from what it should be, and whether to check them (``flagged``).

    A robust linear regression learns how totals follow from subtotal, discount, tax and shipping; refunds count
    by their size. The score is the logarithm of how many times too large or small a total is. An order that
    lacks a part is held against the range of all totals instead, and scores only by what lies beyond it;
    without a total the score is 0. Orders off by more than ``factor`` are flagged, but at most about the share ``most`` of all.
    """
    size = F.abs("total_amount").cast("double")
    rows = scratch_table(orders.select("order_id", "total_amount", size.alias("label"), *[F.col(c).cast("double").alias(c) for c in PARTS]), "amounts")
    whole = rows.dropna()
    usual = rows.agg(F.avg(F.log1p("label")).alias("mean"), F.stddev_pop(F.log1p("label")).alias("spread")).first()
    beyond = F.abs(F.log1p("label") - F.lit(usual.mean)) - 4 * F.lit(usual.spread)
    scored = rows.withColumn("_off", F.greatest(beyond, F.lit(0.0)))
    if not whole.isEmpty():
        features = VectorAssembler(inputCols=list(PARTS), outputCol="features", handleInvalid="keep")
        model = LinearRegression(loss="huber", maxIter=200).fit(features.transform(whole))
        expected = F.greatest("prediction", F.lit(0.0))
        known = F.lit(True)
        for c in PARTS:
            known = known & F.col(c).isNotNull()
        scored = model.transform(features.transform(scored)).withColumn(
            "_off", F.when(known, F.abs(F.log1p("label") - F.log1p(expected))).otherwise(F.col("_off")))
    scored = scored.select("order_id", "total_amount", F.round(F.coalesce("_off", F.lit(0.0)), 6).alias("score"))
    limit = scored.agg(F.percentile_approx("score", 1 - most, 10000)).first()[0] or 0.0
    return scored.withColumn("flagged", F.col("score") > F.greatest(F.lit(limit), F.log(F.lit(factor))))
