"""Read and restore the landing folder, where sales CSV files arrive.

A delivery is a CSV file with a header. A large one may be split into part files, each with a
header, under a `file_name=<its name>` partition directory so a cluster can write it in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructType
from pyspark.sql.streaming import DataStreamReader

from martwright.functions.measures import integer_divide
from martwright.ingest.records import (
    DIALECT,
    CORRUPT_RECORD_COLUMN,
    is_within_field_limit,
    get_valid_records,
    parse_lines,
)
from martwright.operators.frames import union_all
from martwright.schema import CSV_HEADER
from martwright.session import get_shuffle_partitions
from martwright.sources.scratch import new_scratch_path
from martwright.sources.tables import read_line_archive

MIN_PART_LINES, MAX_PART_LINES = 5_000, 250_000

# Lines never contain a line feed. Using it as separator and quote makes the CSV reader strip each
# file's header and return the other lines unsplit, so malformed lines can be preserved verbatim.
_WHOLE_LINE_OPTIONS = {**DIALECT, "sep": "\n", "quote": "\n", "escape": "\n"}
_FILE_SCAN_OPTIONS = {"lineSep": DIALECT["lineSep"], "recursiveFileLookup": "true"}

# Reader options that fail the read if a file's header does not match the expected header.
STRICT_HEADER = {"enforceSchema": "false"}


def read_landing_folder(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Read every data line as `file_name`, `line_text` and unvalidated fields parsed by position.

    `options` are passed to Spark's CSV reader, e.g. to set a different `sep` or `lineSep`.
    """
    return _read_fields(lambda: spark.read, folder, **options)


def stream_landing_folder(
    spark: SparkSession, folder: str, **options: str
) -> DataFrame:
    """Read incoming files as a stream, with the same output as `read_landing_folder`."""
    return _read_fields(lambda: spark.readStream, folder, **options)


def read_sales_csv(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Read the folder's valid records using the declared schema, skipping malformed lines."""
    return get_valid_records(read_landing_folder(spark, folder, **options))


def read_csv_inferred(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Read arbitrary CSV files, taking names from the header and inferring types from all values.

    Intended for exploring unknown files. Inference costs an extra pass, one bad value forces a
    column to string, and values such as ZIP codes lose their leading zeros. Lines exceeding Spark's
    parser field limit are skipped. An empty folder returns a DataFrame with no columns.
    """
    options = {**DIALECT, **options}

    def read_lines(header: bool) -> DataFrame:
        line_options = {
            **_FILE_SCAN_OPTIONS,
            **options,
            **_WHOLE_LINE_OPTIONS,
            "lineSep": options["lineSep"],
        }
        lines_df = spark.read.options(**line_options).csv(
            folder, "value string", header=header
        )
        return lines_df.filter(is_within_field_limit(lines_df.value, options["sep"]))

    first_row = read_lines(header=False).first()
    if first_row is None:
        return spark.range(0).select()
    header_df = spark.range(1, numPartitions=1).select(
        lit(first_row.value).alias("value")
    )
    # PySpark only infers schemas from files or an RDD; the JVM reader also takes a Dataset[String].
    jvm_dataset = getattr(header_df.union(read_lines(header=True))._jdf, "as")(
        spark._jvm.Encoders.STRING()
    )
    reader = spark.read.options(header="true", inferSchema="true", **options)
    return DataFrame(reader._jreader.csv(jvm_dataset), spark)


def list_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery's `part_count` and `size_bytes` without opening any files."""
    files = spark.read.load(folder, format="binaryFile", recursiveFileLookup="true")
    return files.groupBy(_delivery_name().alias("file_name")).agg(
        count("*").alias("part_count"), F.sum("length").alias("size_bytes")
    )


def unpack_line_archive(
    archive: DataFrame,
    folder: str,
    lines_per_part: int | None = None,
    compression: str | None = None,
) -> None:
    """Reconstruct the source files in a landing folder from archived lines.

    Large files are split into parts for parallel writes. Each part starts with the file's header.
    If that is missing or blank, the default header is used so readers do not skip the first record.
    """
    lines_per_part = lines_per_part or _compute_lines_per_part(archive)
    is_header = col("line_no") == 1
    with_part_df = archive.withColumn(
        "part", integer_divide(col("line_no"), lines_per_part)
    )
    header_text = when(
        is_header & col("line_text").rlike(r"[^\x00-\x20]"), col("line_text")
    )
    headers = (
        with_part_df.select("file_name", "part", header_text.alias("header"))
        .distinct()
        .groupBy("file_name")
        .agg(collect_set("part").alias("parts"), F.max("header").alias("header"))
        .select(
            "file_name",
            coalesce("header", lit(",".join(CSV_HEADER))).alias("line_text"),
            explode("parts").alias("part"),
        )
    )
    # Headers get a null line number here, which sorts first.
    (
        with_part_df.filter(~is_header)
        .unionByName(headers, allowMissingColumns=True)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("file_name", "part")
        .text(folder, compression)
    )


def restore_landing_folder(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    compression: str | None = None,
) -> str:
    """Unpack the line archive in `data_dir`, by default into scratch space, and return the path."""
    folder = folder or new_scratch_path(spark, "landing")
    unpack_line_archive(
        read_line_archive(spark, data_dir), folder, compression=compression
    )
    return folder


def _read_fields(
    reader_factory: Callable[[], DataFrameReader | DataStreamReader],
    folder: str,
    sep: str = ",",
    **options: str,
) -> DataFrame:
    """Read and parse data lines, using a text scan to recover blank lines the CSV reader skips."""

    def add_file_name(df: DataFrame) -> DataFrame:
        return df.select(_delivery_name(), "*").toDF("file_name", "line_text")

    line_schema = StructType().add(sep.join(CSV_HEADER), StringType())
    csv_options = {**_WHOLE_LINE_OPTIONS, **_FILE_SCAN_OPTIONS, **options}
    non_blank_df = (
        reader_factory().options(**csv_options).csv(folder, line_schema, header=True)
    )
    text_df = reader_factory().options(**{**_FILE_SCAN_OPTIONS, **options}).text(folder)
    blank_df = text_df.filter(
        (text_df.value < "!") & ~text_df.value.rlike(r"[^\x00-\x20]")
    )
    corrupt_df = add_file_name(blank_df).withColumn(CORRUPT_RECORD_COLUMN, lit(""))
    return union_all([parse_lines(add_file_name(non_blank_df), sep), corrupt_df])


def _compute_lines_per_part(archive: DataFrame) -> int:
    """Choose a part size that gives each write task several parts to reduce skew."""
    target_lines = archive.count() // (4 * get_shuffle_partitions(archive.sparkSession))
    return min(max(target_lines, MIN_PART_LINES), MAX_PART_LINES)


def _delivery_name() -> Column:
    def unescape(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    path = col("_metadata.file_path")
    file_name = col("_metadata.file_name")
    is_partitioned = path.contains("/file_name=")
    partition_value = substring_index(substring_index(path, "/file_name=", -1), "/", 1)
    # Paths are URL-encoded, and the `file_name=` partition value is encoded twice. This runs for
    # every line, so skip decoding in the common case where the path has no escapes.
    decoded = when(is_partitioned, unescape(unescape(partition_value))).otherwise(
        unescape(file_name)
    )
    return (
        when(path.contains("%"), decoded)
        .when(is_partitioned, partition_value)
        .otherwise(file_name)
    )
