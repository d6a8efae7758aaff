"""Readers for the corpus tables, each stored as `<name>.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (`doc_id`, `text`, `lang`, `source`, `n_chars`)."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table (`doc_id`, `quality`, `toxic`), which covers a subset of documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (`item_id`, `text`) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table (`vec_id`, `embedding`, `label`)."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
