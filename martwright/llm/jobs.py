"""Jobs that run each corpus operator on a data directory and return a summary row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from martwright.llm import bpe
from martwright.llm.decontamination import find_contamination
from martwright.llm.embeddings import cluster_embeddings
from martwright.llm.language import identify_language, train_language_model
from martwright.llm.lexicon import Lexicon, learn_lexicon
from martwright.llm.minhash import group_near_duplicates
from martwright.llm.pii import KINDS, find_pii
from martwright.llm.pretokens import vocabulary_path
from martwright.llm.repeats import remove_duplicate_substrings
from martwright.llm.sharding import assign_shards, stored_size
from martwright.llm.tables import (
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
)
from martwright.llm.token_counts import count_tokens
from martwright.llm.toxicity import score_toxicity
from martwright.llm.transducer import Merges

TOXIC_SCORE = 0.5
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. `held_out` marks the 20% test split."""
    scored_df = score_toxicity(
        _read_texts(spark, data_dir), train_lexicon(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "n_matches",
        "n_quoted",
    )


def train_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a lexicon of abusive terms from the labels in `data_dir`, excluding the test split."""
    labels_df = read_labels(spark, data_dir).filter(~_is_toxicity_holdout())
    return learn_lexicon(_read_texts(spark, data_dir), labels_df)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. `held_out` marks the 25% test split."""
    held_out = _assign_fold(4) == 2
    model = train_language_model(read_documents(spark, data_dir).filter(~held_out))
    scored_df = identify_language(_read_texts(spark, data_dir), model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9 and count their links."""
    return cluster_embeddings(read_embeddings(spark, data_dir), min_cosine=0.9)


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to contiguous shards balanced by byte size, with a checksum of each text.

    The sharding strategy (`law`) is always `bytes`. Adding a shard moves every boundary under this
    strategy, so `grown_shard` is null. Null text has checksum 0, the same as empty text.
    """
    checksum = zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32")
    sizes_df = _read_texts(spark, data_dir).select(
        "doc_id", stored_size().alias("size"), checksum
    )
    return assign_shards(sizes_df, shards, col("size")).select(
        *sizes_df.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    flagged_df = find_contamination(
        _read_texts(spark, data_dir), read_benchmark(spark, data_dir)
    )
    detail_cols = ("item_id", "n_items", "matched_words", "coverage", "changed_slots")
    return flagged_df.select("doc_id", "contaminated", *detail_cols)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    ranks = bpe.read_ranks(vocabulary_path(ENCODING_VOCABULARY, tokenizer_dir))
    serialized_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.encode(_read_texts(spark, data_dir), ranks, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1_024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those that exceed a context length."""
    merges = Merges.read(vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir))
    counts_df = count_tokens(_read_texts(spark, data_dir), merges).drop("text")
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and return a digest of the remaining text.

    `n_repeated_words` counts the words in duplicate passages of over 50 words, including passages
    that are retained because they are shorter than 400 bytes.
    """
    return remove_duplicate_substrings(
        _read_texts(spark, data_dir), min_bytes=400, report_words=51
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("span_starts").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's PII spans as `kind:start:end`.

    The per-kind counts and `base_sha256` cover unobfuscated identifiers only. `spans` also includes
    obfuscated identifiers and those embedded in a longer sequence of numbers.
    """

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")

    spans = col("pii_spans")
    plain_spans = F.filter(spans, lambda span: ~span.disguised)
    return find_pii(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(count_spans(plain_spans, kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        (size(spans) - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a five-word shingle similarity of at least 85%; keep one per group."""
    return group_near_duplicates(_read_texts(spark, data_dir), threshold=0.85)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _assign_fold(5) == 0
