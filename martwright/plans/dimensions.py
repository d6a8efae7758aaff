"""Build staging and dimension rows and assign their surrogate keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    current_date,
    isnull,
    lit,
    md5,
    substring,
)

from martwright.functions.rows import file_position_hash
from martwright.operators.ordering import add_sequential_ids
from martwright.schema import (
    AUDIT_COLUMNS,
    LOAD_DATE,
    MART_COLUMNS,
    SALES_ID,
    Dimension,
)

# Assign ids in date order, keeping each order's lines adjacent for better compression.
STAGING_ORDER = ("Order_Date", "Order_Id", "Item_Id")


def stage_lines(
    lines: DataFrame, first_id: int = 1, line_count: int | None = None
) -> DataFrame:
    """Assign consecutive Sales_IDs in date order; duplicate lines each get their own id.

    A short digest of the remaining columns breaks ties, which makes the ids deterministic and keeps
    the sort key narrow. Pass `line_count`, if known, to avoid an extra scan.
    """
    other_cols = (
        col(name).cast("string") for name in MART_COLUMNS if name not in STAGING_ORDER
    )
    tiebreakers = {
        "_digest": substring(md5(array_join(array(*other_cols), "|", "\\N")), 1, 16),
        # The file position lets large groups of duplicates be split across tasks, avoiding skew.
        "_position": file_position_hash(lines),
    }
    df = lines.withColumns(tiebreakers).select(*MART_COLUMNS, *tiebreakers)
    order_by = [*STAGING_ORDER, *tiebreakers]
    # The digest is incompressible, so compute it after the shuffle.
    deferred = {"_digest": tiebreakers["_digest"]}
    return add_sequential_ids(
        df, order_by, SALES_ID, first_id, line_count, deferred
    ).drop(*tiebreakers)


def get_distinct_members(lines: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct natural keys in `lines`. Nulls compare equal; strings match exactly."""
    return lines.select(*dimension.natural_key).distinct()


def assign_surrogate_keys(
    members: DataFrame,
    dimension: Dimension,
    run_date: date | None,
    first_id: int = 1,
    member_count: int | None = None,
) -> DataFrame:
    """Add surrogate keys and audit dates to a materialized table of new natural keys.

    Pass `member_count`, if known, to avoid an extra scan.
    """
    keys_df = members.select(*dimension.natural_key)
    return (
        add_sequential_ids(
            keys_df,
            dimension.numbering_order,
            dimension.id_column,
            first_id,
            member_count,
        )
        .withColumns(dict.fromkeys(AUDIT_COLUMNS, audit_date(run_date)))
        .select(*dimension.columns)
    )


def audit_date(run_date: date | None) -> Column:
    """Return the run date as a column, defaulting to the current date."""
    return lit(run_date.isoformat()).cast("date") if run_date else current_date()


def is_placeholder() -> Column:
    """Return a predicate for placeholders of missing dimension members, which have no load date."""
    return isnull(LOAD_DATE)


def largest_ids(df: DataFrame, *id_columns: str) -> list[int]:
    """Return the maximum of each id column, or 0 if it has no values."""
    return [max_id or 0 for max_id in df.agg(*map(F.max, id_columns)).first()]
