"""Predict missing item categories from the tokens in item names.

The model is naive Bayes, stored as a table of weights per token and label. Training is an
aggregation and prediction is a join, so neither the vocabulary nor the labels need to fit on one
machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    struct,
)

from martwright.functions.rows import all_not_null
from martwright.functions.text import normalize_text
from martwright.operators.lookup import join_lookup
from martwright.sources.scratch import materialize

# Smoothing pseudo-count per token, distributed across labels according to the class priors.
# It prevents rare tokens, such as brand names, from outweighing tokens that describe the item.
PRIOR_NAMES = 10
_EMPTY_TOKEN = ""


def build_labeled_items(export: DataFrame) -> DataFrame:
    """Return a raw extract's distinct item ids and names, with normalized category as `label`."""
    items = export.filter(all_not_null(["item_id", "sku"])).select(
        "item_id", "sku", normalize_text("category")
    )
    return items.toDF("Item_Id", "Item_Name", "label").distinct()


def predict_categories(train_df: DataFrame, items: DataFrame) -> DataFrame:
    """Train on the `label` and Item_Name of `train_df`, and add `predicted_label` to `items`.

    Names with no known tokens get the most common label. Predictions are null if the training set
    is empty.
    """
    names = items.select("Item_Name").distinct()
    tokens = names.withColumn(
        "word", explode(array_append(_tokenize_item_name(), _EMPTY_TOKEN))
    )
    predictions = (
        join_lookup(tokens, _train_classifier(train_df), ["word"])
        .groupBy("Item_Name", "label")
        .agg((F.max("prior") + F.sum("evidence")).alias("score"))
        .groupBy("Item_Name")
        .agg(max_by("label", struct("score", "label")).alias("predicted_label"))
    )
    return join_lookup(items, predictions, ["Item_Name"], "left")


def _train_classifier(train_df: DataFrame) -> DataFrame:
    """Compute the weight (`evidence`) and label log `prior` for each observed token-label pair."""
    label_share = count("*") / max(train_df.count(), 1)
    label_priors = train_df.groupBy("label").agg(label_share.alias("share"))
    token_counts = (
        train_df.withColumn("word", explode(_tokenize_item_name()))
        .groupBy("word", "label")
        .count()
    )
    # Among labels with no matching token, only the most common can score highest. Assign it to
    # the empty token, which is appended to every name, so that it is always a candidate.
    fallback = label_priors.orderBy(desc("share"), desc("label")).limit(1)
    fallback = fallback.withColumns({"word": lit(_EMPTY_TOKEN), "count": lit(0)})
    evidence = log1p(col("count") / (PRIOR_NAMES * col("share")))
    return materialize(
        join_lookup(token_counts, label_priors, ["label"])
        .unionByName(fallback)
        .select(
            "word",
            "label",
            _to_fixed_point(log("share")).alias("prior"),
            _to_fixed_point(evidence).alias("evidence"),
        )
    )


def _tokenize_item_name() -> Column:
    return array_distinct(regexp_extract_all(lower("Item_Name"), lit(r"\p{L}{2,}"), 0))


def _to_fixed_point(log_value: Column) -> Column:
    """Scale to an integer so sums are order-independent and near ties resolve deterministically."""
    return (log_value * 1e6).cast("bigint")
