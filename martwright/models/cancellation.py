"""Predict order cancellation probability from features available at order time."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    greatest,
    lit,
    log,
    log1p,
)

from martwright.functions.rows import all_not_null
from martwright.functions.text import normalize_text
from martwright.plans.cleaning import drop_empty_sales
from martwright.sources.scratch import materialize

# Status and billing state leak the label, so they must never be used as features.
FEATURES = ("payment_method", "log_value", "log_lines", "discount_share")
_NUM_HASHED_FEATURES = 1_024


def build_order_features(export: DataFrame) -> DataFrame:
    """Aggregate a raw extract to one row per order with its date, features and `canceled` label."""
    value = greatest(F.sum("value").cast("double"), lit(0.0))
    discount = coalesce(avg("discount_percent").cast("double") / 100, lit(0.0))
    lines = drop_empty_sales(export).filter(all_not_null(["order_id", "order_date"]))
    return lines.groupBy(col("order_id").alias("Order_Id")).agg(
        F.min("order_date").alias("order_date"),
        bool_or(col("status").eqNullSafe("canceled")).alias("canceled"),
        # Aggregate a checksum instead of the string to avoid a sort-based aggregation.
        F.min(crc32(normalize_text("payment_method")))
        .cast("string")
        .alias("payment_method"),
        log1p(value).alias("log_value"),
        log(count("*")).alias("log_lines"),
        discount.alias("discount_share"),
    )


def predict_cancellations(export: DataFrame, cutoff: date) -> DataFrame:
    """Fit a logistic regression on orders before `cutoff` and score those on or after it.

    Feature hashing keeps the model size fixed and handles null or unseen payment methods. If the
    training set has only one class, every order gets the Laplace-smoothed cancellation rate.
    """
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    orders = hasher.transform(materialize(build_order_features(export)))
    is_train = col("order_date") < lit(cutoff)
    train_df = orders.filter(is_train)
    test_df = orders.filter(~is_train)
    train_count, canceled_count = train_df.agg(count("*"), count_if("canceled")).first()
    if 0 < canceled_count < train_count:
        regression = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-5)
        model = regression.fit(
            train_df.withColumn("label", col("canceled").cast("double"))
        )
        test_df = model.transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((canceled_count + 1) / (train_count + 2))
    return test_df.select(
        "Order_Id", "canceled", probability.alias("cancel_probability")
    )
