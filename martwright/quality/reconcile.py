"""Source-to-target reconciliation between the cleaned source and the mart."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    equal_null,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode_outer,
    row_number,
    struct,
    when,
    zeroifnull,
)

from martwright.functions.measures import money_sum, sum_revenue_or_null, whole_sum
from martwright.functions.rows import all_not_null, row_hash
from martwright.operators.frames import join_on, union_all, pad_missing_groups
from martwright.operators.lookup import Lookup, join_lookup, join_lookups, prefilter
from martwright.plans.star import Star
from martwright.quality.integrity import (
    duplicate_members,
    has_ambiguous_dates,
    order_date_mismatches,
)
from martwright.schema import (
    ADDRESS,
    CUSTOMERS,
    ITEMS,
    MART_COLUMNS,
    MONEY_TOTAL,
    ORDERS,
    REGION,
    SALES_ID,
    Dimension,
)
from martwright.session import is_broadcastable, run_concurrently
from martwright.sources.scratch import SaveFn, materialize

SUMMED_MEASURES = ("Total", "Discount_Amount", "Qty_Ordered")
TOP_SALE_COUNT = 10
TOP_SALE_COLUMNS = ("Item_Name", "Qty_Ordered", "Category", "Total")
_UNGROUPED_CHECKS = (
    "row_count",
    "year_count",
    "state_count",
    *(f"sum_{measure.lower()}" for measure in SUMMED_MEASURES),
)


class ReconciliationError(RuntimeError):
    """Raised when a target table does not reconcile with its source."""


def compute_control_totals(lines: DataFrame) -> DataFrame:
    """Compute control totals (`check_name`, `group_value`, `figure`) in one scan of `lines`."""
    return control_totals_from_summary(summarize_lines(lines))


def summarize_lines(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pre-aggregate sales lines for the control totals, including any `extra_aggs`."""
    return lines.groupBy("Gender", "Year", "State").agg(*_totals(), *extra_aggs)


def control_totals_from_summary(summary: DataFrame) -> DataFrame:
    """Compute control totals from the output of `summarize_lines`."""
    metrics = [
        *_measure_metrics(),
        *_value_count_metrics("Year"),
        *_value_count_metrics("State"),
    ]
    return _sum_metrics([_explode_metrics(summary, [*metrics, _gender_metric()])])


def control_totals_of_star(star: Star, report: DataFrame | None = None) -> DataFrame:
    """Compute a star schema's control totals, aggregating facts once by address and once by order.

    Each grouped count includes the facts that match the relevant dimension. Gender counts require
    a match in all five dimensions, or are read from the stored `report` if given.
    """
    line_count = F.count("*").alias("lines")
    if report is None:
        return _sum_metrics(
            [_compute_address_metrics(star), _compute_purchase_metrics(star)]
        )
    by_year = star.purchases("Year", totals=[line_count]).groupBy("Year")
    return _sum_metrics(
        [
            _compute_address_metrics(star),
            _explode_metrics(
                by_year.agg(F.sum("lines").alias("lines")), _value_count_metrics("Year")
            ),
            _explode_metrics(
                report.groupBy("Gender").agg(line_count), [_gender_metric()]
            ),
        ]
    )


def reconcile(
    source: DataFrame, star: Star, report: DataFrame | None = None
) -> DataFrame:
    """Return the source value, mart value and difference for each control total."""
    return compare_metrics(
        compute_control_totals(source), control_totals_of_star(star, report)
    )


def check_mart(
    source: DataFrame,
    star: Star,
    report: DataFrame | None = None,
    save: SaveFn = materialize,
) -> DataFrame:
    """Reconcile control totals and check that violation counts are 0; see `compute_mart_metrics`."""
    mart_metrics = compute_mart_metrics(source, star, report, save)
    return compare_metrics(compute_control_totals(source), mart_metrics)


def compute_mart_metrics(
    source: DataFrame,
    star: Star,
    report: DataFrame | None,
    save: SaveFn,
    floor: Decimal | None = None,
) -> DataFrame:
    """Compute the mart's control totals and violation counts.

    Violations are duplicate dimension members, facts that resolve to two order dates, and ranks at
    which the source and mart top sales differ. The checks run concurrently, and their small
    results are persisted with `save`. For `floor`, see `compare_top_sales`.
    """
    tasks = [
        lambda: save(control_totals_of_star(star, report)),
        lambda: save(_count_key_violations(star)),
        lambda: save(_count_top_sale_mismatches(source, star, floor)),
    ]
    return union_all(run_concurrently(source.sparkSession, tasks))


def compare_metrics(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare source and target metrics, treating a metric missing from either side as 0."""
    sides = {"source_value": source, "target_value": target}
    difference = col("source_value") - col("target_value")
    return (
        union_all(df.withColumnRenamed("figure", side) for side, df in sides.items())
        .groupBy("check_name", "group_value")
        .agg(*(money_sum(side).alias(side) for side in sides))
        .withColumns(
            {"difference": difference.cast(MONEY_TOTAL), "passed": difference == 0}
        )
    )


def require_same_values(
    source: DataFrame, target: DataFrame, column: str, table: str
) -> Row:
    """Raise `ReconciliationError` unless the distinct values of `column` match, including null.

    Returns metrics from the same pass: `values`, `source_rows`, `stored_rows` and `source_total`.
    """
    sides = {"source_rows": source, "stored_rows": target.select(column)}
    metrics = (
        union_all(df.withColumn(side, lit(True)) for side, df in sides.items())
        .groupBy(column)
        .agg(
            *(F.count(side).alias(side) for side in sides),
            sum_revenue_or_null(source).alias("_total"),
        )
        .select(*sides, col("_total").alias("Total"))
        .agg(
            count_if(least(*sides) == 0).alias("strays"),
            F.count("*").alias("values"),
            *(whole_sum(side).alias(side) for side in sides),
            sum_revenue_or_null(source).alias("source_total"),
        )
        .first()
    )
    if unmatched_count := metrics.strays:
        raise ReconciliationError(
            f"{unmatched_count} values of {column} are only in the source or {table}"
        )
    return metrics


def compute_row_totals(df: DataFrame) -> Row:
    """Return the row count (`lines`) and the sum of each measure."""
    return df.agg(*_totals()).first()


def require_totals(expected: Row, target: DataFrame, table: str) -> None:
    """Raise `ReconciliationError` unless `compute_row_totals(target)` matches the source totals."""
    if (actual := compute_row_totals(target)) != expected:
        raise ReconciliationError(
            f"rows and sums of {table} are {actual}, the source's {expected}"
        )


def compute_top_sale_threshold(summary: DataFrame, max_col: str) -> Decimal | None:
    """Return a lower bound on top-sale Totals from group maxima, or None with too few groups."""
    # Lines with null keys are excluded from the mart, so the threshold allows for missing rows.
    totals = (
        summary.select(max_col).dropna().orderBy(desc(max_col)).take(2 * TOP_SALE_COUNT)
    )
    return totals[-1][max_col] if len(totals) >= TOP_SALE_COUNT else None


def compare_top_sales(
    source: DataFrame,
    star: Star,
    count: int = TOP_SALE_COUNT,
    floor: Decimal | None = None,
) -> DataFrame:
    """Rank the top sales in the source and mart, and flag whether they match at each `position`.

    `floor` is a known lower bound on the Total of the top `count` source lines. It lets scans skip
    smaller sales.
    """
    if floor is not None:
        source = source.filter(col("Total") >= floor)
    # Rows that tie on all sort columns are identical in every compared column.
    sort_cols = [desc_nulls_last("Total"), "Item_Name", "Qty_Ordered", "Category"]
    sides = {"source": source, "target": _find_top_sale_candidates(star, count, floor)}
    top_sales = union_all(
        df.select(*TOP_SALE_COLUMNS)
        .orderBy(*sort_cols)
        .limit(count)
        .withColumn("side", lit(side))
        for side, df in sides.items()
    )
    position = row_number().over(Window.partitionBy("side").orderBy(*sort_cols))
    side_count = F.count("*").over(Window.partitionBy("position", *TOP_SALE_COLUMNS))
    ranked = top_sales.select("side", position.alias("position"), *TOP_SALE_COLUMNS)
    return ranked.withColumn("sides_agree", side_count == len(sides))


def compare_columns(staging: DataFrame, star: Star) -> DataFrame:
    """Count, for each mart column, the facts whose resolved value differs from staging.

    This detects foreign keys that reference the wrong member, which counts and sums cannot. Each
    fact is compared once per matching member. A missing member is a mismatch in that dimension's
    columns, and a missing staging row is a mismatch in all columns.
    """
    members = {
        d.id_column: df.select(d.id_column, struct(*d.natural_key).alias(d.table))
        for d, df in star.dimensions.items()
    }
    lookups = [Lookup(df, [id_column], "left") for id_column, df in members.items()]
    struct_by_column = {
        column: col(d.table) for d in star.dimensions for column in d.natural_key
    }
    staged = col("staged")

    def build_column_result(column: str) -> Column:
        mart_struct = struct_by_column.get(column, struct(column))
        is_unmatched = isnull(staged) | isnull(mart_struct)
        is_mismatch = is_unmatched | ~equal_null(mart_struct[column], staged[column])
        return struct(
            lit(column).alias("column_name"),
            F.count("*").alias("compared_lines"),
            count_if(is_mismatch).alias("mismatched_lines"),
        )

    return (
        join_lookups(star.fact, lookups, [SALES_ID])
        .join(
            staging.select(SALES_ID, struct(*MART_COLUMNS).alias("staged")),
            SALES_ID,
            "left",
        )
        .agg(array(*map(build_column_result, MART_COLUMNS)).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("passed", col("mismatched_lines") == 0)
    )


def compare_rows(source: DataFrame, report: DataFrame) -> DataFrame:
    """Return each distinct row whose source and report counts differ, with both counts.

    This is a two-way `exceptAll`, except that duplicates are counted rather than expanded, so even
    a heavily duplicated row produces a single output row.
    """
    sides = {"source_copies": source, "report_copies": report}
    tagged_dfs = [
        df.select(*MART_COLUMNS, lit(True).alias(side)) for side, df in sides.items()
    ]
    return (
        union_all(tagged_dfs)
        .groupBy(*MART_COLUMNS)
        .agg(*(F.count(side).alias(side) for side in sides))
        .filter(col("source_copies") != col("report_copies"))
    )


def compute_lookup_coverage(
    lines: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Count, per dimension, lines that match, match only in a null-safe join, or are unmatched."""

    def compute_coverage(dimension: Dimension, dimension_df: DataFrame) -> DataFrame:
        key = dimension.natural_key
        key_counts = lines.groupBy(*key).count()
        existing_keys = dimension_df.groupBy(*key).agg(lit(True).alias("held"))
        is_matched = isnotnull("held")
        return join_on(key_counts, existing_keys, key, "left", null_safe=True).agg(
            lit(dimension.table).alias("dimension"),
            whole_sum(when(is_matched & all_not_null(key), col("count"))).alias(
                "matched_lines"
            ),
            whole_sum(when(is_matched & ~all_not_null(key), col("count"))).alias(
                "null_matched_lines"
            ),
            whole_sum(when(~is_matched, col("count"))).alias("unmatched_lines"),
            count_if(~is_matched).alias("new_members"),
        )

    return union_all(compute_coverage(*entry) for entry in dimensions.items())


def find_in_report(sample: DataFrame, report: DataFrame) -> DataFrame:
    """Add a `found` flag marking sample rows that match a report row on all mart columns."""
    hashed_dfs = [
        df.withColumn("hash", row_hash(MART_COLUMNS)) for df in (report, sample)
    ]
    candidates = (
        prefilter(*hashed_dfs, ["hash"])
        .groupBy(*MART_COLUMNS)
        .agg(lit(True).alias("found"))
    )
    joined = join_lookup(sample, candidates, MART_COLUMNS, "left", null_safe=True)
    return joined.withColumn("found", isnotnull("found"))


def _compute_address_metrics(star: Star) -> DataFrame:
    """Compute counts by state, and totals that include each fact once regardless of matches."""
    address_totals = star.fact.groupBy(ADDRESS.id_column).agg(*_totals())
    states = _collect_rows_per_id(star, ADDRESS, "State")
    joined = _explode_matches(
        address_totals.join(states, ADDRESS.id_column, "left"), ADDRESS
    )
    summary = joined.groupBy("State", "is_first", "is_match").agg(
        *(F.sum(name).alias(name) for name in ("lines", *SUMMED_MEASURES))
    )
    sums = [when(col("is_first"), metric) for metric in _measure_metrics()]
    counts = [when(col("is_match"), metric) for metric in _value_count_metrics("State")]
    return _explode_metrics(summary, [*sums, *counts])


def _compute_purchase_metrics(star: Star) -> DataFrame:
    """Count facts by year, and their join matches across all dimensions by gender."""
    attributes = {CUSTOMERS: ["Gender"], ITEMS: [], ADDRESS: [], REGION: []}
    lookups = [
        Lookup(_collect_rows_per_id(star, d, *attributes[d]), [d.id_column], "left")
        for d in attributes
    ]
    facts = _explode_matches(join_lookups(star.fact, lookups, [SALES_ID]), CUSTOMERS)
    match_counts = (
        array_size(d.table).cast("bigint") for d in (ITEMS, ADDRESS, REGION)
    )
    counts_by_order = facts.groupBy(ORDERS.id_column, "Gender").agg(
        count_if("is_first").alias("lines"),
        F.sum(when(col("is_match"), math.prod(match_counts))).alias("matches"),
    )
    orders = star.dimensions[ORDERS].select(ORDERS.id_column, "Year")
    summary = (
        join_lookup(orders, counts_by_order, [ORDERS.id_column])
        .groupBy("Year", "Gender")
        .agg(*(F.sum(name).alias(name) for name in ("lines", "matches")))
    )
    gender_metric = when(isnotnull("matches"), _gender_metric("matches"))
    return _explode_metrics(summary, [*_value_count_metrics("Year"), gender_metric])


def _collect_rows_per_id(
    star: Star, dimension: Dimension, *attributes: str
) -> DataFrame:
    """Collect a dimension's rows into an array per id, which normally has one element."""
    rows = collect_list(struct(lit(True).alias("is_match"), *attributes))
    return (
        star.dimensions[dimension]
        .groupBy(dimension.id_column)
        .agg(rows.alias(dimension.table))
    )


def _explode_matches(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Explode a `_collect_rows_per_id` array, setting `is_first` exactly once per input row."""
    exploded = df.select("*", posexplode_outer(dimension.table).alias("nth", "member"))
    return exploded.select(
        *df.columns, "member.*", (zeroifnull("nth") == 0).alias("is_first")
    )


def _find_top_sale_candidates(
    star: Star, count: int, floor: Decimal | None
) -> DataFrame:
    """Return a superset of the top `count` facts joined to items, filtered before any shuffle."""
    if not is_broadcastable(star.dimensions[ITEMS]):
        facts = star.fact if floor is None else star.fact.filter(col("Total") >= floor)
        # Fetch more than `count`, since some of the top facts may have no matching item.
        totals = facts.select("Total").dropna().orderBy(desc("Total")).take(100 * count)
        if totals:
            top_facts = materialize(star.fact.filter(col("Total") >= totals[-1].Total))
            candidates = materialize(star.with_fact(top_facts).lines(*TOP_SALE_COLUMNS))
            if candidates.count() >= count:
                return candidates
        if floor is not None:
            return _find_top_sale_candidates(star, count, floor=None)
    return star.lines(*TOP_SALE_COLUMNS)


def _count_key_violations(star: Star) -> DataFrame:
    tables = [dimension.table for dimension in star.dimensions]
    duplicates = pad_missing_groups(
        duplicate_members(star.dimensions), "dimension", tables
    )
    duplicate_counts = duplicates.groupBy("dimension").agg(
        F.count("row_count").alias("members")
    )
    mismatch_metric = _metric("order_date_mismatches", col("mismatch_count"))
    # Skip the fact scan when every purchase id has a single date, since no mismatch is possible.
    facts_to_check = (
        star.fact
        if has_ambiguous_dates(star.dimensions[ORDERS])
        else star.fact.limit(0)
    )
    return union_all(
        [
            _explode_metrics(
                duplicate_counts,
                [_metric("duplicate_members", col("members"), "dimension")],
            ),
            _explode_metrics(
                order_date_mismatches(star.with_fact(facts_to_check)), [mismatch_metric]
            ),
        ]
    )


def _count_top_sale_mismatches(
    source: DataFrame, star: Star, floor: Decimal | None
) -> DataFrame:
    mismatches = compare_top_sales(source, star, floor=floor).filter(
        ~col("sides_agree")
    )
    summary = mismatches.agg(count_distinct("position").alias("positions"))
    return _explode_metrics(
        summary, [_metric("top_sales_differences", col("positions"))]
    )


def _totals() -> list[Column]:
    return [
        F.count("*").alias("lines"),
        *(F.sum(name).alias(name) for name in SUMMED_MEASURES),
    ]


def _metric(check_name: str, value: Column, group_col: str | None = None) -> Column:
    return struct(
        lit(check_name).alias("check_name"),
        (col(group_col) if group_col else lit(None))
        .cast("string")
        .alias("group_value"),
        value.cast(MONEY_TOTAL).alias("figure"),
    )


def _measure_metrics() -> list[Column]:
    sums = [_metric(f"sum_{name.lower()}", col(name)) for name in SUMMED_MEASURES]
    return [_metric("row_count", col("lines")), *sums]


def _value_count_metrics(column: str) -> list[Column]:
    """Build overall and per-value non-null counts for a column. The null group's count is 0."""
    non_null_count = when(isnotnull(column), col("lines"))
    name = column.lower()
    return [
        _metric(f"{name}_count", non_null_count),
        _metric(f"count_by_{name}", non_null_count, column),
    ]


def _gender_metric(count_col: str = "lines") -> Column:
    return _metric("rows_by_gender", col(count_col), "Gender")


def _explode_metrics(summary: DataFrame, metrics: Iterable[Column]) -> DataFrame:
    """Explode each summary row into one row per metric, dropping null metric structs."""
    return summary.select(inline(array(*metrics))).filter(isnotnull("check_name"))


def _sum_metrics(metric_dfs: Iterable[DataFrame]) -> DataFrame:
    padded = pad_missing_groups(union_all(metric_dfs), "check_name", _UNGROUPED_CHECKS)
    return padded.groupBy("check_name", "group_value").agg(
        money_sum("figure").alias("figure")
    )
