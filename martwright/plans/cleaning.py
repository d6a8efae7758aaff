"""Clean raw extract rows and map them to sales lines in the mart schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, try_subtract

from martwright.functions.rows import all_not_null
from martwright.schema import (
    DIMENSION_COLUMNS,
    EXPORT_SCHEMA,
    MART_NAMES,
    NAMES_BY_HEADER,
    PERSONAL_COLUMNS,
)
from martwright.sources.tables import read_export

# The shop's export overstates every quantity by one, so this raw value means zero units.
QUANTITY_OFFSET = 1


def standardize_names(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Rename columns from CSV header names (e.g. `User Name`) to the extract schema's names.

    Missing columns raise `ValueError` if `strict` is set and are ignored otherwise.
    """
    renamed_df = raw_df.withColumnsRenamed(NAMES_BY_HEADER)
    if strict:
        present = {column.lower() for column in renamed_df.columns}
        if missing := [
            column for column in EXPORT_SCHEMA.names if column not in present
        ]:
            raise ValueError(f"the extract lacks the columns {', '.join(missing)}")
    return renamed_df


def drop_empty_sales(export_df: DataFrame) -> DataFrame:
    """Drop raw rows that represent zero units or have a null quantity.

    Filtering on the raw quantity instead of the corrected one allows predicate pushdown.
    """
    return export_df.filter(col("qty_ordered") != QUANTITY_OFFSET)


def correct_quantity(export_df: DataFrame) -> DataFrame:
    """Subtract the export offset from each quantity. Product returns become negative."""
    return export_df.withColumn(
        "qty_ordered", try_subtract("qty_ordered", lit(QUANTITY_OFFSET))
    )


def to_mart_schema(export_df: DataFrame) -> DataFrame:
    """Correct quantities, drop PII columns and rename the rest, without filtering rows.

    Columns that are not part of the extract, such as a change id, pass through.
    """
    return (
        correct_quantity(export_df)
        .drop(*PERSONAL_COLUMNS)
        .withColumnsRenamed(MART_NAMES)
    )


def clean_sales(export_df: DataFrame) -> DataFrame:
    """Convert an extract to sales lines, leaving duplicates, nulls and string values unchanged."""
    return to_mart_schema(drop_empty_sales(export_df))


def read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract in `data_dir` and return its cleaned sales lines."""
    return clean_sales(read_export(spark, data_dir))


def is_sale() -> Column:
    """Return a predicate for mart rows with a non-zero quantity (sale or return). Never null."""
    return coalesce(col("Qty_Ordered") != 0, lit(False))


def has_all_keys() -> Column:
    """Return a predicate for lines whose dimension join keys are all non-null.

    A null key matches no dimension member, which excludes the line from the fact table.
    """
    return all_not_null(DIMENSION_COLUMNS)
