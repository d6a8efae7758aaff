"""Data quality checks that run at the end of every mart run, with results stored in the mart."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull

from martwright.functions.measures import whole_sum
from martwright.plans.star import Star
from martwright.quality import reconcile
from martwright.schema import MART_COLUMNS, MART_SCHEMA, REPORT, SOURCE
from martwright.session import run_concurrently
from martwright.sources.scratch import Scratch
from martwright.sources.warehouse import Warehouse

NULL_COUNTS = "source_null_counts"
CHECKS = "mart_checks"

log = logging.getLogger(__name__)


def record_checks(warehouse: Warehouse) -> None:
    """Write source null counts and reconciliation results, and log a warning if any check fails.

    A single aggregation of the source yields its null counts, its control totals, and a lower
    bound used to filter the source and facts in the top-sales check.
    """
    source = warehouse.read(SOURCE, MART_SCHEMA).select(*MART_COLUMNS)
    star = Star.from_warehouse(warehouse)
    report = warehouse.read(REPORT, MART_SCHEMA)
    with Scratch(warehouse.spark) as scratch:
        null_aggs = (
            count_if(isnull(name)).alias(f"null_{name}") for name in MART_COLUMNS
        )
        max_total = F.max("Total").alias("largest")
        summary = scratch.save(reconcile.summarize_lines(source, max_total, *null_aggs))

        def check_star() -> DataFrame:
            threshold = reconcile.compute_top_sale_threshold(summary, "largest")
            return reconcile.compute_mart_metrics(
                source, star, report, scratch.save, threshold
            )

        def profile_source() -> DataFrame:
            null_counts = summary.agg(
                *(whole_sum(f"null_{name}").alias(name) for name in MART_COLUMNS)
            )
            warehouse.write(NULL_COUNTS, null_counts, overwrite=True)
            return reconcile.control_totals_from_summary(summary)

        tasks = [profile_source, check_star]
        results = reconcile.compare_metrics(*run_concurrently(warehouse.spark, tasks))
        checks = warehouse.write(CHECKS, results, overwrite=True)
    if failed_count := checks.filter(~col("passed")).count():
        log.warning(
            "%d checks failed; see %s", failed_count, warehouse.location(CHECKS)
        )
