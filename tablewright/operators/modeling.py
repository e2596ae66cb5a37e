"""Models trained and applied with Spark ML: order-cancellation scoring.

Features are built with DataFrame expressions and per-customer aggregates
(combined per task before the shuffle, so a customer with many orders costs
little), assembled into vectors and fed to a distributed logistic
regression whose gradient is aggregated across the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import run_folder

FEATURES = [
    "total", "total_missing", "log_total", "refund", "lead_days", "lead_missing", "ship_before_order",
    "order_month", "order_weekday", "customer_missing", "customer_unknown", "tenure_days",
    "earlier_orders", "earlier_cancel_rate",
]


def cancellation_features(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per distinct order: ``label`` (1 when cancelled, any spelling) and the features.

    Customer history is made of the customer's orders of earlier days, which is
    all that is known when an order comes in. Orders are first counted per
    customer and day, so a customer with very many orders has no more rows to
    put in order than there are days.
    """
    o = orders.distinct().withColumn(
        "label", (F.upper(F.trim("status")) == "CANCELLED").cast("double")
    ).fillna({"label": 0.0})
    daily = o.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("label").alias("cancelled")
    )
    before = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    history = daily.select(
        "customer_id", "order_date", F.sum("orders").over(before).alias("h_orders"), F.sum("cancelled").over(before).alias("h_cancelled")
    )
    signup = customers.select("customer_id", "signup_date").dropDuplicates(["customer_id"])
    signup = signup.withColumn("__known", F.lit(1.0))
    j = o.join(history, ["customer_id", "order_date"], "left").join(signup, "customer_id", "left")
    lead = F.datediff("est_ship_date", "order_date")
    earlier = F.coalesce("h_orders", F.lit(0))
    total = F.col("order_total").cast("double")
    return j.select(
        "order_id",
        "customer_id",
        "label",
        F.coalesce(total, F.lit(0.0)).alias("total"),
        total.isNull().cast("double").alias("total_missing"),
        F.log1p(F.abs(F.coalesce(total, F.lit(0.0)))).alias("log_total"),
        (F.coalesce(total, F.lit(0.0)) < 0).cast("double").alias("refund"),
        F.coalesce(lead, F.lit(0)).cast("double").alias("lead_days"),
        lead.isNull().cast("double").alias("lead_missing"),
        F.coalesce(lead < 0, F.lit(False)).cast("double").alias("ship_before_order"),
        F.month("order_date").cast("double").alias("order_month"),
        F.dayofweek("order_date").cast("double").alias("order_weekday"),
        F.col("customer_id").isNull().cast("double").alias("customer_missing"),
        (F.col("customer_id").isNotNull() & F.col("__known").isNull()).cast("double").alias("customer_unknown"),
        F.coalesce(F.datediff("order_date", "signup_date"), F.lit(0)).cast("double").alias("tenure_days"),
        earlier.cast("double").alias("earlier_orders"),
        F.when(earlier > 0, F.col("h_cancelled") / earlier).otherwise(F.lit(0.0)).alias("earlier_cancel_rate"),
    )


def train_cancellation_model(features: DataFrame, max_iter: int = 50, reg: float = 0.01) -> PipelineModel:
    """Fit scaler and logistic regression on ``features`` (the output of :func:`cancellation_features`).

    The model is stored in the shared folder and read back. A freshly fitted one holds a summary of its training and,
    through that, the session, which can't be sent to executors once it has observed a query.
    """
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
    ]
    path = f"{run_folder(features.sparkSession, 'model')}/data"
    Pipeline(stages=stages).fit(features).save(path)
    return PipelineModel.load(path)


def is_held_out(key: str, holdout_percent: int = 20) -> Column:
    """True for the rows kept from training: a hash of ``key``, stable across reruns and partitionings."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < holdout_percent


def split_by_key(df: DataFrame, key: str, holdout_percent: int = 20) -> tuple[DataFrame, DataFrame]:
    """The rows to train on and the held-out ones; see ``is_held_out``."""
    held_out = is_held_out(key, holdout_percent)
    return df.where(~held_out), df.where(held_out)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Cancellation probability and 0/1 prediction for every row of ``features``."""
    out = model.transform(features)
    return out.select(
        "order_id",
        "customer_id",
        F.col("label").cast("int").alias("cancelled"),
        F.element_at(vector_to_array(F.col("probability")), 2).alias("cancel_probability"),
        F.col("prediction").cast("int").alias("predicted_cancelled"),
    )


def held_out_auc(model: PipelineModel, held_out: DataFrame) -> float:
    """Area under the ROC curve on rows not used for training."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(held_out))
