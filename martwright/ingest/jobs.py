"""Ingestion jobs for the landed CSV files in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.ingest import inspection, landing
from martwright.ingest.records import QUARANTINE_TABLE, quarantine_lines
from martwright.sources.scratch import Scratch, materialize
from martwright.sources.tables import read_line_archive
from martwright.sources.warehouse import Warehouse


def sales_csv_read(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read the landed CSV files with headers into typed rows using the declared schema.

    Returns one row per valid record, with all 36 columns and the source file name. No cleaning is
    applied, and malformed lines are skipped without failing the read. Reads from `folder` if given,
    otherwise from the archive.
    """
    return landing.read_sales_csv(
        spark, folder or landing.restore_landing_folder(spark, data_dir)
    )


def sales_csv_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write invalid lines to the quarantine table with their location and rejection reason.

    The file name and line number let the sender correct them. The reason is 'blank', 'field_count'
    or 'bad_value'; for 'bad_value', the first invalid column is also reported.
    """
    invalid_df = quarantine_lines(read_line_archive(spark, data_dir))
    return Warehouse.at(spark, target).write(QUARANTINE_TABLE, invalid_df)


def sales_csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all landed lines, with value counts per type.

    Returns one row per column position. The counts distinguish a true string column from one
    inferred as string because of a few bad values.
    """
    return inspection.infer_column_types(read_line_archive(spark, data_dir))


def sales_csv_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns have an inferred type that differs from the declared type.

    Reading the files without the schema produces these types: ZIP codes as numbers, monetary
    amounts as doubles, or entire columns as strings.
    """
    with Scratch(spark) as scratch:
        folder = landing.restore_landing_folder(spark, data_dir, scratch.new_path())
        return materialize(inspection.compare_inferred_schema(spark, folder))


def sales_csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed file's header has the expected columns in the expected order.

    Loads read fields by position and cannot detect swapped text columns. Returns one row per
    file, with a verdict and the misplaced columns.
    """
    return inspection.check_headers(read_line_archive(spark, data_dir))


def landing_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that duplicate another file's content under a different name.

    Loading both would double-count their sales. Each file with data is listed with the first file
    by name that has the same lines.
    """
    return inspection.find_duplicate_files(read_line_archive(spark, data_dir))


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files with their sizes and line counts.

    Compare the result with the sender's manifest to detect missing, empty and truncated files
    before a load starts.
    """
    return inspection.file_inventory(read_line_archive(spark, data_dir))


def landing_folder_listing(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the deliveries in a landing folder with their sizes, without opening any files.

    If `folder` is given, this only lists the file system and writes nothing. Otherwise, the
    archived lines are temporarily written to scratch space, without a shuffle, and listed there.
    """
    if folder:
        return landing.list_landing_folder(spark, folder).drop("part_count")
    with Scratch(spark) as scratch:
        folder = scratch.new_path()
        lines_df = read_line_archive(spark, data_dir).drop("line_no")
        lines_df.write.partitionBy("file_name").text(folder)
        return materialize(landing_folder_listing(spark, data_dir, folder))
