"""Profile landed files and their column types before a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    octet_length,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DateType, StructField

from martwright.functions.measures import whole_sum
from martwright.functions.rows import concat_matching_names
from martwright.ingest.landing import read_csv_inferred
from martwright.ingest.records import (
    CORRUPT_RECORD_COLUMN,
    is_blank,
    parse_field,
    parse_data_lines,
    parse_lines,
)
from martwright.operators.frames import content_digest, union_all
from martwright.operators.lookup import join_lookup
from martwright.plans.cleaning import standardize_names
from martwright.schema import CSV_HEADER, EXPORT_SCHEMA
from martwright.sources.scratch import materialize


def file_inventory(archive: DataFrame) -> DataFrame:
    """Return each file's size in bytes, total line count and non-empty data line count."""
    return archive.groupBy("file_name").agg(
        F.sum(octet_length("line_text") + 1).alias("size_bytes"),
        count("*").alias("line_count"),
        count_if(_is_data_line()).alias("data_lines"),
    )


def check_headers(archive: DataFrame) -> DataFrame:
    """Validate each file's header, returning a `verdict` and any `misplaced_columns`.

    Fields are read by position, so a file that swaps two text columns silently loads wrong
    values. The verdict is 'missing', 'field_count', 'other_names' or 'expected'. The comparison
    is case-insensitive.
    """
    header_text = when(col("line_no") == 1, col("line_text")).otherwise("")
    headers = (
        archive.select("file_name", header_text.alias("line_text"))
        .distinct()
        .groupBy("file_name")
        .agg(F.max("line_text").alias("line_text"))
    )
    mismatches = concat_matching_names(
        {
            column: ~lower(column).eqNullSafe(expected_name.lower())
            for column, expected_name in zip(EXPORT_SCHEMA.names, CSV_HEADER)
        }
    )
    verdict = (
        when(is_blank(), "missing")
        .when(isnotnull(CORRUPT_RECORD_COLUMN), "field_count")
        .when(mismatches != "", "other_names")
        .otherwise("expected")
    )
    validated_df = parse_lines(headers).withColumn("verdict", verdict)
    misplaced_columns = when(col("verdict") == "other_names", mismatches).alias(
        "misplaced_columns"
    )
    return validated_df.select("file_name", "verdict", misplaced_columns)


def find_duplicate_files(archive: DataFrame) -> DataFrame:
    """Map each file with data to the first file by name with the same data lines, in any order.

    Loads do not deduplicate lines, so a file resent under a new name would be counted twice.
    """
    file_digests = materialize(
        archive.filter(_is_data_line())
        .groupBy("file_name")
        .agg(
            count("*").alias("data_lines"),
            content_digest(["line_text"]).alias("digest"),
        )
    )
    originals = file_digests.groupBy("digest").agg(
        F.min("file_name").alias("original_file")
    )
    joined_df = join_lookup(file_digests, originals, ["digest"]).drop("digest")
    return joined_df.withColumn("is_resent", col("file_name") != col("original_file"))


def infer_column_types(archive: DataFrame) -> DataFrame:
    """Infer the narrowest type for each CSV column position, with value counts per type.

    Unlike an inferred schema alone, this shows when one bad value forces a column to string. Lines
    with the wrong field count are ignored because their values are misaligned.
    """
    fields = posexplode(array(*EXPORT_SCHEMA.names))
    type_counts = (
        parse_data_lines(archive.filter(~is_blank()))
        .filter(isnull(CORRUPT_RECORD_COLUMN))
        .select(fields.alias("index", "text"))
        .groupBy("index", _infer_value_type(col("text")).alias("kind"))
        .count()
    )
    first_header = archive.filter(col("line_no") == 1).agg(
        coalesce(min_by("line_text", "file_name"), lit("")).alias("line_text")
    )
    names_df = parse_lines(first_header).select(fields.alias("index", "column_name"))

    def count_values(*value_types: str) -> Column:
        return whole_sum(when(col("kind").isin(*value_types), col("count")))

    non_empty_count = whole_sum("count") - count_values("empty")
    inferred_type = (
        when(non_empty_count == 0, "string")
        .when(non_empty_count == count_values("int"), "int")
        .when(non_empty_count == count_values("int", "bigint"), "bigint")
        .when(non_empty_count == count_values("int", "bigint", "decimal"), "double")
        .when(non_empty_count == count_values("date"), "date")
        .otherwise("string")
    )
    return (
        union_all([type_counts, names_df])
        .groupBy((col("index") + 1).alias("position"))
        .agg(
            F.max("column_name").alias("column_name"),
            inferred_type.alias("inferred_type"),
            count_values("empty").alias("empty_values"),
            count_values("int", "bigint").alias("integer_values"),
            count_values("decimal").alias("decimal_values"),
            count_values("date").alias("date_values"),
            count_values("text").alias("text_values"),
        )
    )


def compare_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the schema Spark infers from a folder's CSV files with the declared schema.

    Returns one row per declared column: its inferred type (null if missing from the header),
    whether that matches the declared type, and its non-null count under the inferred schema.
    """
    df = standardize_names(read_csv_inferred(spark, folder))
    inferred_types = {name.lower(): dtype for name, dtype in df.dtypes}

    def compare_field(field: StructField) -> Column:
        declared_type = field.dataType.simpleString()
        inferred_type = inferred_types.get(field.name)
        return struct(
            lit(field.name).alias("column_name"),
            lit(declared_type).alias("declared_type"),
            lit(inferred_type).cast("string").alias("inferred_type"),
            lit(inferred_type == declared_type).alias("types_agree"),
            count(field.name if inferred_type else lit(None)).alias("value_count"),
        )

    return df.agg(array(*map(compare_field, EXPORT_SCHEMA)).alias("all")).select(
        inline("all")
    )


def _is_data_line() -> Column:
    return (col("line_no") != 1) & (col("line_text") != "")


def _infer_value_type(text: Column) -> Column:
    numeric_type = (
        when(text.contains("."), "decimal")
        .when(isnotnull(text.try_cast("int")), "int")
        .when(isnotnull(text.try_cast("bigint")), "bigint")
        .otherwise("decimal")
    )
    # Numbers and dates start with a minus sign or a digit, so most text can skip the regex match.
    return (
        when(isnull(text), "empty")
        .when(~text.between("-", ":"), "text")
        .when(text.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z"), numeric_type)
        .when(isnotnull(parse_field(text, DateType())), "date")
        .otherwise("text")
    )
