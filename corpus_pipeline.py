"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the session, the previous stage's output, and the data directory containing the
labels and the benchmark. Each result is materialized before the next stage reads it, so executor
loss requires recomputing at most the current stage.

All stages accept null and very long texts, duplicate rows and empty tables. All but the last
return exactly their input columns, including any extra ones.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from martwright.llm import bpe
from martwright.llm.decontamination import find_contamination
from martwright.llm.jobs import ENCODING_VOCABULARY, TOXIC_SCORE, train_lexicon
from martwright.llm.minhash import drop_near_duplicates
from martwright.llm.pii import find_pii
from martwright.llm.pretokens import vocabulary_path
from martwright.llm.tables import read_benchmark, read_documents
from martwright.llm.tasks import workspace
from martwright.llm.toxicity import score_toxicity
from martwright.session import create_session, scale_shuffle_partitions
from martwright.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that score as toxic. A null or empty text is not toxic."""
    lexicon = train_lexicon(spark, sf_dir)
    is_clean = col("score") < TOXIC_SCORE
    return _run_preserving_columns(
        docs, lambda df: score_toxicity(df, lexicon).filter(is_clean)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (80% five-word shingle overlap), keeping the smallest id per group.

    Texts without words never match other documents. Duplicate rows are reduced to one.
    """
    return _run_preserving_columns(
        docs, lambda df: drop_near_duplicates(df, threshold=0.8)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item. Null and empty texts are kept."""
    benchmark = read_benchmark(spark, sf_dir)
    is_clean = ~col("contaminated")
    return _run_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).filter(is_clean)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and update `n_chars`. Rows without PII are unchanged."""

    def redact(df: DataFrame) -> DataFrame:
        redacted_df = find_pii(df).withColumn("text", col("redacted"))
        if "n_chars" not in df.columns:
            return redacted_df
        length = when(size("pii_spans") > 0, F.length("text")).otherwise(col("n_chars"))
        return redacted_df.withColumn("n_chars", length)

    return _run_preserving_columns(docs, redact)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` and `n_tokens`, and set `text` to the decoded tokens (empty for null)."""
    ranks = bpe.read_ranks(vocabulary_path(ENCODING_VOCABULARY))
    encoded_df = bpe.encode(docs, ranks, round_trip=True)
    with_counts_df = encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))
    return with_counts_df.withColumn("text", col("decoded").cast("string")).drop(
        "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory. Only the final output is retained.

    The shuffle partition count is raised above the session setting if the input size requires it.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with scale_shuffle_partitions(docs), workspace(spark) as save:
        for _, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _run_preserving_columns(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a step with pass-through columns temporarily renamed so it cannot overwrite them."""
    step_columns = ("doc_id", "text", "n_chars")
    aliases = [
        name if name in step_columns else f"_kept_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return step(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    args = parser.parse_args()
    run(create_session(), args.data_dir).write.parquet(args.output)
