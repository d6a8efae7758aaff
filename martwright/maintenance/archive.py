"""Archival of old sales from a mart to a separate star schema."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.operators.lookup import join_lookup
from martwright.plans.star import Star
from martwright.schema import FACT, ORDERS, SOURCE, Dimension
from martwright.session import run_concurrently
from martwright.sources.scratch import Scratch
from martwright.sources.warehouse import TableExistsError, Warehouse


def archive_sales(live: Warehouse, archive: Warehouse, cutoff: date) -> None:
    """Move facts with an order date before `cutoff` to the archive and copy their dimension members.

    An order with several dates uses the latest; undated facts are not archived. Members referenced
    only by archived facts are deleted from the live mart. Nothing is deleted until the archive is
    complete, so a failed run can be retried and rerunning a successful one is a no-op.
    Archives are write-once: the run fails if an existing archive lacks an eligible fact. A mart
    with a source table is also rejected, because its next rebuild would restore the sales.
    """
    live.refuse_existing([SOURCE])
    star = Star.from_warehouse(live)
    latest_dates = (
        star.dimensions[ORDERS]
        .groupBy(ORDERS.id_column)
        .agg(F.max("Order_Date").alias("day"))
    )
    with Scratch(live.spark) as scratch:
        old_orders = scratch.save(
            latest_dates.filter(col("day") < lit(cutoff)).drop("day")
        )
        facts_to_archive = join_lookup(
            star.fact, old_orders, [ORDERS.id_column], "semi"
        )
        if not archive.is_complete(FACT):
            _write_archive(star.with_fact(scratch.save(facts_to_archive)), archive)
        elif not facts_to_archive.exceptAll(
            Star.from_warehouse(archive).fact
        ).isEmpty():
            raise TableExistsError(
                f"{archive.root} holds other sales; archive to a new folder"
            )
        if not facts_to_archive.isEmpty():
            live.rewrite(
                FACT, join_lookup(star.fact, old_orders, [ORDERS.id_column], "anti")
            )
        live_star = Star.from_warehouse(live)
        archived_star = Star.from_warehouse(archive)

        def prune_dimension(dimension: Dimension) -> None:
            join_keys = [dimension.id_column]
            live_ids = _get_referenced_ids(live_star, dimension)
            ids_to_delete = scratch.save(
                _get_referenced_ids(archived_star, dimension).join(
                    live_ids, join_keys, "anti"
                )
            )
            members = live_star.dimensions[dimension]
            live.rewrite(
                dimension.table, join_lookup(members, ids_to_delete, join_keys, "anti")
            )

        run_concurrently(
            live.spark,
            [partial(prune_dimension, dimension) for dimension in star.dimensions],
        )


def _write_archive(star: Star, archive: Warehouse) -> None:
    """Write the archive tables. The fact table goes last because it marks the archive complete."""

    def copy_members(dimension: Dimension, members: DataFrame) -> None:
        referenced_members = join_lookup(
            members, _get_referenced_ids(star, dimension), [dimension.id_column], "semi"
        )
        archive.write(dimension.table, referenced_members, overwrite=True)

    run_concurrently(
        archive.spark,
        [partial(copy_members, *item) for item in star.dimensions.items()],
    )
    archive.write(FACT, star.fact, overwrite=True)


def _get_referenced_ids(star: Star, dimension: Dimension) -> DataFrame:
    return star.fact.select(dimension.id_column).distinct()
