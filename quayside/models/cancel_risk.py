"""Predict the probability that a new order will be cancelled.

The model is a logistic regression on the order's hour, its line count, and the buyer's
cancellation rate relative to the global rate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    log,
    log1p,
    pmod,
)

from quayside.functions.times import timestamp
from quayside.marts.orders import first_create, order_events, action_time_if
from quayside.operators.frames import summarise
from quayside.operators.joins import lookup
from quayside.runtime import materialise
from quayside.shop import CANCEL

# Buyers are target-encoded out of fold, so an order's label never leaks into its buyer's rate.
NUM_FOLDS = 5
# Smoothing strength: at this many orders, a buyer's rate and the global rate have equal weight.
PRIOR_ORDERS = 20

_INPUT_COLUMNS = ["hour", "lines", "buyer_lift"]


def build_order_dataset(actions: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each created order with its buyer, line count and first cancellation time."""
    orders = summarise(
        order_events(actions),
        ["order_id"],
        created_at=first_create()["action_time"],
        user_id=first_create()["user_id"],
        cancelled_at=F.min(action_time_if(CANCEL)),
    )
    line_counts = summarise(lines, ["order_id"], lines=count("*"))
    return (
        orders.dropna(subset="created_at")
        .join(line_counts, "order_id", "left")
        .fillna({"lines": 0})
    )


def train(orders: DataFrame, cutoff: datetime, model_dir: str) -> None:
    """Train on orders and cancels before ``cutoff``, and save the model to a new directory."""
    spark = orders.sparkSession
    was_cancelled = coalesce(col("cancelled_at") < timestamp(cutoff), lit(False))
    training_orders = orders.filter(col("created_at") < timestamp(cutoff)).withColumn(
        "label", was_cancelled
    )
    _compute_buyer_lifts(training_orders).write.parquet(f"{model_dir}/buyers")

    # Collapse identical examples into weights, so iterations scan thousands of rows, not all orders.
    examples = summarise(
        _with_model_inputs(training_orders, model_dir),
        [*_INPUT_COLUMNS, col("label").cast("int")],
        weight=count("*"),
    )
    # One neutral example per class keeps the fit finite if the training data has only one class.
    prior = spark.range(2).selectExpr(
        "12 hour", "1 lines", "0 buyer_lift", "id label", "1 weight"
    )
    weighted_examples = materialise(examples.unionByName(prior)).withColumn(
        "features", _build_feature_vector()
    )
    regression = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4)
    regression.fit(weighted_examples).write().save(f"{model_dir}/regression")


def score(orders: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``risk`` column to ``orders`` using the model saved in ``model_dir``."""
    model = LogisticRegressionModel.load(f"{model_dir}/regression")
    scored = model.transform(
        _with_model_inputs(orders, model_dir).withColumn(
            "features", _build_feature_vector()
        )
    )
    risk = F.round(vector_to_array("probability")[1], 6)
    return scored.select(*orders.columns, risk.alias("risk"))


def _compute_buyer_lifts(training_orders: DataFrame) -> DataFrame:
    """Compute each buyer's out-of-fold log ratio of smoothed to global cancellation rate."""
    order_count, cancel_count = training_orders.agg(
        count("*"), count_if("label")
    ).first()
    global_rate = (cancel_count + 1) / (order_count + 2)

    def log_lift(fold: int) -> Column:
        is_out_of_fold = col("fold") != fold
        smoothed_cancels = (
            count_if(is_out_of_fold & col("label")) + PRIOR_ORDERS * global_rate
        )
        return log(
            smoothed_cancels / (count_if(is_out_of_fold) + PRIOR_ORDERS) / global_rate
        )

    buyer_orders = training_orders.dropna(subset="user_id").withColumn(
        "fold", _assign_fold()
    )
    return summarise(
        buyer_orders,
        ["user_id"],
        lifts=array(*(log_lift(fold) for fold in range(NUM_FOLDS))),
    )


def _with_model_inputs(orders: DataFrame, model_dir: str) -> DataFrame:
    reader = orders.sparkSession.read.schema("user_id bigint, lifts array<double>")
    buyer_lift = F.round(coalesce(get("lifts", _assign_fold()), lit(0.0)), 1)
    return lookup(orders, reader.parquet(f"{model_dir}/buyers"), "user_id").withColumns(
        {"hour": F.hour("created_at"), "buyer_lift": buyer_lift}
    )


def _assign_fold() -> Column:
    return pmod(F.hash("order_id"), NUM_FOLDS)


def _build_feature_vector() -> Column:
    log_lines = log1p("lines")
    hour_one_hot = ((col("hour") == hour).cast("double") for hour in range(24))
    return array_to_vector(
        array(col("buyer_lift"), log_lines, log_lines * log_lines, *hour_one_hot)
    )
