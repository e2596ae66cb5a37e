"""Predictive jobs: scoring orders for cancellation risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.modeling import cancellation_features, is_held_out, score, split_by_key, train_cancellation_model
from tablewright.sources.tables import read_table
from tablewright.session import materialize


def order_cancellation_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on 80% of orders (hash split on order id) and score every distinct order.

    Output: order id, customer id, whether it was cancelled, the model's
    cancellation probability, its 0/1 prediction, and whether the order was
    held out from training.
    """
    features = materialize(cancellation_features(
        read_table(spark, source_dir, "purchase_orders"), read_table(spark, source_dir, "shop_customers")
    ), "features")
    train, _ = split_by_key(features, "order_id")
    model = train_cancellation_model(train)
    return score(model, features).withColumn("held_out", is_held_out("order_id"))
