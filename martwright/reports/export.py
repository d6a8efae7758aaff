"""CSV export of the sales report for downstream consumers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, length

from martwright.functions.measures import money_sum, whole_sum
from martwright.ingest.records import DIALECT
from martwright.operators.frames import content_digest, union_all
from martwright.quality.reconcile import ReconciliationError
from martwright.schema import MART_COLUMNS, MART_SCHEMA
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import repartition_for_write

REPORT_EXPORT = "report_sales_csv"
FOLDER_COLUMNS = ("Year", "Month")
# Fields may contain line breaks, so the files are not splittable. This limit keeps each file small
# enough to read without splitting and to open in a spreadsheet.
MAX_ROWS_PER_FILE = 1_000_000


def export_report(report: DataFrame, folder: str) -> DataFrame:
    """Write CSV files with headers, partitioned by year and month, overwriting any earlier export.

    The files are read back once to verify that each partition matches the report exactly. Returns
    per-partition control totals from that read, so consumers can validate their own loads.
    """
    writer = repartition_for_write(report, *FOLDER_COLUMNS).write.partitionBy(
        *FOLDER_COLUMNS
    )
    writer.options(
        **DIALECT,
        header=True,
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
        partitionOverwriteMode="static",
    ).csv(folder, mode="overwrite")

    digest = content_digest(MART_COLUMNS).alias("digest")
    exported = read_exported_report(report.sparkSession, folder)
    actual = materialize(
        exported.groupBy(*FOLDER_COLUMNS).agg(*_control_totals(), digest)
    )
    expected = report.groupBy(*FOLDER_COLUMNS).agg(digest)
    digest_counts = union_all([expected, actual]).groupBy(*expected.columns).count()
    if not digest_counts.filter(col("count") != 2).isEmpty():
        raise ReconciliationError(
            f"the files in {folder} do not read back as the report"
        )
    return actual.drop("digest")


def read_exported_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export with the report's schema."""
    # Empty fields are null regardless of nullValue. A random marker keeps `""` an empty string.
    reader = spark.read.options(
        **DIALECT, header=True, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(MART_SCHEMA).csv(folder).select(*MART_COLUMNS)


def _control_totals() -> list[Column]:
    """Build aggregates that detect dropped rows, nulls read as zeros, and trimmed strings."""
    text_length = length("Item_Name") + length("User_Name") + length("Place_Name")
    return [
        count("*").alias("line_count"),
        whole_sum("Qty_Ordered").alias("units"),
        money_sum("Total").alias("revenue"),
        count_if(isnull("Total")).alias("null_totals"),
        whole_sum(text_length).alias("text_length"),
    ]
